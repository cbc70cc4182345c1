"""Check HTML extraction against a reference tree built with Python's standard HTML parser."""

import html
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from moodreel.functions.films import parse_release_date
from moodreel.functions.markup import decode_entities
from moodreel.operators import pages
from moodreel.plans import catalog
from tests import brute_force
from tests.support import (
    apply_column_function,
    assert_same_rows,
    make_table,
    get_physical_plan,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)

EXTRACTORS = [
    (pages.year_headings, brute_force.headings),
    (pages.list_entries, brute_force.list_entries),
    (pages.table_entries, brute_force.table_entries),
    (
        lambda listing_df: pages.extract_catalog_entries(listing_df).drop("date_text"),
        brute_force.catalog_entries,
    ),
]
HEADING = '<span class="mw-headline" id="2004">2004</span>'


class PageGenerator:
    """Generate random, well-formed HTML pages that exercise parser edge cases."""

    TEXTS = (
        "Snow",
        " (May 2, 2009) ",
        "a < b",
        "c > d",
        "&amp;",
        "&#x41;&nbsp;",
        "&ndash;",
        "\n",
        "31 June 2011",
    )
    TEXTS += ("é😀",)
    ASIDES = (
        "<!-- <li><i>no</i></li> -->",
        "<script>x = '</li><ol><i>'</script>",
        "<br>",
        "<img alt='<i>'/>",
    )

    def __init__(self, seed):
        self.random = random.Random(seed)

    def element(self, name, content, **attributes):
        rendered_attrs = [self.attribute(*pair) for pair in attributes.items()]
        noise_attrs = ["title='a > b id=\"2001\"'", 'data-id="2002"', "hidden"]
        rendered_attrs += self.random.sample(noise_attrs, self.random.randint(0, 2))
        self.random.shuffle(rendered_attrs)
        return f"<{' '.join([self.any_case(name), *rendered_attrs])}>{content}</{self.any_case(name)}>"

    def attribute(self, name, value):
        quote = self.random.choice(['"', "'"] + [""] * (" " not in value))
        return f"{self.any_case(name)}{self.random.choice(['=', ' = '])}{quote}{value}{quote}"

    def any_case(self, name):
        return self.random.choice([name, name.upper()])

    def several(self, make_fragment, max_count):
        return "".join(
            make_fragment() for _ in range(self.random.randint(0, max_count))
        )

    def inline(self, depth=3):
        def make_fragment():
            if depth and self.random.random() < 0.5:
                return self.element(
                    self.random.choice(["i", "i", "b", "span", "ins"]),
                    self.inline(depth - 1),
                )
            return self.random.choice(self.TEXTS + self.ASIDES)

        return self.several(make_fragment, 3)

    def heading(self):
        year = self.random.choice(["2001", "2009_b", "2015", "1999", "&#50;003"])
        classes = self.random.choice(
            ["mw-headline", "a mw-headline b", "mw-headlines", "mw&#45;headline"]
        )
        heading = self.element(
            "span", self.inline(1) + year + self.inline(), id=year, **{"class": classes}
        )
        return self.random.choice([heading, self.element("span", heading)])

    def table(self):
        headers = self.random.choices(
            ["Movie", " <b>Movie</b>\n", "Original&#32;airdate", "Cast"], k=3
        )
        rows = self.element(
            "tr", "".join(self.element("th", header) for header in headers)
        )
        rows += self.several(
            lambda: self.element(
                "tr", self.several(lambda: self.element("td", self.inline()), 4)
            ),
            3,
        )
        return self.element(
            "table",
            rows,
            **{"class": self.random.choice(["wikitable sortable"] * 5 + ["wikitable"])},
        )

    def page(self):
        def make_section():
            return self.heading() + self.element(
                "ol", self.several(lambda: self.element("li", self.inline()), 4)
            )

        return self.several(make_section, 8) + self.several(self.table, 12)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (catalog.page_year_headings, brute_force.headings),
        (catalog.page_list_entries, brute_force.list_entries),
        (catalog.page_table_entries, brute_force.table_entries),
        (catalog.film_catalog_build, brute_force.catalog_entries),
    ],
)
def test_extraction_matches_reference_on_sample_pages(spark, any_dir, query, expected):
    expected_rows = brute_force.extract_per_page(
        read_table_rows(any_dir, "listing_pages"), expected
    )
    assert_same_rows(collect_dicts(query(spark, any_dir)), expected_rows)


@pytest.mark.parametrize(("extract", "expected"), EXTRACTORS)
def test_extraction_handles_markup_edge_cases(spark, extract, expected):
    texts = [
        None,
        "",
        "<",
        "<!-- open",
        "<script>open",
        *(PageGenerator(seed).page() for seed in range(300)),
    ]
    rows = [{"page_id": page_id, "html": text} for page_id, text in enumerate(texts)]
    expected_rows = brute_force.extract_per_page(rows, expected)
    assert len(expected_rows) > 200
    assert_same_rows(
        collect_dicts(extract(make_table(spark, "listing_pages", rows))), expected_rows
    )


@pytest.mark.parametrize(("extract", "expected"), EXTRACTORS[:2])
def test_extraction_handles_deeply_nested_elements(spark, extract, expected):
    def nest_tags(name, text):
        return f"<{name}>(" * 50 + text + f")</{name}>" * 50

    item = f"<li>{nest_tags('b', 'note')}{nest_tags('i', 'Snow')}<br> May 2</li>"
    rows = [
        {
            "page_id": 1,
            "html": HEADING.replace(">2004<", f">{nest_tags('span', '2004')}<")
            + f"<ol>{item}</ol>",
        }
    ]
    expected_rows = brute_force.extract_per_page(rows, expected)
    assert len(expected_rows) == 1
    assert_same_rows(
        collect_dicts(extract(make_table(spark, "listing_pages", rows))), expected_rows
    )


def test_list_item_end_tags_are_optional(spark):
    page_df = make_table(
        spark,
        "listing_pages",
        [(1, "", f"{HEADING}<ol><li><i>A</i> x<li>none<li><i>B</i></ol>")],
    )
    assert collect_tuples(pages.list_entries(page_df), "item_no") == [
        (1, 0, 0, 2004, "A", "x"),
        (1, 0, 2, 2004, "B", None),
    ]


def test_large_page_is_not_truncated(spark):
    items = "".join(
        f"<li><i>Film {number}</i> (May 2)</li>" for number in range(30_000)
    )
    entries_df = pages.extract_catalog_entries(
        make_table(spark, "listing_pages", [(1, "", f"{HEADING}<ol>{items}</ol>")])
    )
    assert collect_tuples(
        entries_df.agg(F.count("*"), F.max_by("title", "entry_no"))
    ) == [(30_000, "Film 29999")]


def test_decode_entities_matches_html_unescape(spark):
    texts = [
        "&amp;lt;",
        "&#39;&#X1F600;",
        "&apos;&nosuch;",
        "R&D &copy 2",
        "&#150;&#129;",
    ]
    texts += [
        "&#0;&#xD800;&#99999999999;",
        "&#xfeff;",
        "&",
        "&#;",
        "&#65",
        "&NotEqualTilde;",
        "",
    ]
    assert apply_column_function(spark, decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_parse_release_date(spark):
    expected = {
        "(December 5)": date(2009, 12, 5),
        "2\N{NO-BREAK SPACE}May 2011 or June 3, 2012": date(2011, 5, 2),
        "2012-02-29[3]": date(2012, 2, 29),
        "May 2013": date(2013, 5, 1),
        "May 2, 20134": date(2009, 5, 2),
        "112 May 2013": date(2013, 5, 1),
        "may 2, Mayday 3, May 2nd": date(2009, 1, 1),
        None: date(2009, 1, 1),
        "February 29": None,
        "2010-13-01": None,
        "May 0, 2010": None,
        "May 0000": None,
    }
    assert apply_column_function(
        spark, lambda text: parse_release_date(text, F.lit(2009)), list(expected)
    ) == list(expected.values())
    null_year = F.lit(None).cast("int")
    assert apply_column_function(
        spark, lambda text: parse_release_date(text, null_year), ["May 2", "soon"]
    ) == [None, None]


def test_extraction_plan_has_no_shuffle_or_python_udf(spark, tables_dir):
    plan = get_physical_plan(
        pages.extract_catalog_entries(
            spark.read.parquet(f"{tables_dir}/listing_pages.parquet")
        )
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
