"""Extract film entries from the year headings, lists and tables of `(page_id, html)` listing pages.

Each page is parsed within a single row, so extraction requires no shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodreel.functions.films import extract_first_year, parse_release_date
from moodreel.functions.markup import (
    attribute,
    elements,
    extract_first_direct_text,
    mark_tags,
    text_content,
)
from moodreel.functions.values import let
from moodreel.operators.layout import with_pushdown_barrier

# Listing page layout: films from the 2000s are in lists, and films from the 2010s are in every second table.
HEADING_CLASS = "mw-headline"
LIST_DECADE, TABLE_DECADE = "200", "201"
TABLE_CLASS = "wikitable sortable"
FILM_TABLES = (3, 5, 7, 9, 11, 13, 15, 17, 19)
TITLE_HEADER = "Movie"
DATE_HEADER = "Original airdate"


def year_headings(pages: DataFrame) -> DataFrame:
    """Return `(page_id, heading_no, anchor, heading)` for each single-year heading, numbered in page order."""
    return _numbered(pages, _extract_year_headings, "heading_no")


def list_entries(pages: DataFrame) -> DataFrame:
    """Extract items with an italic title from the 2000s lists, matching the k-th list to the k-th 2000s heading."""
    return _numbered(pages, _extract_list_entries, "entry_no").drop("entry_no")


def table_entries(
    pages: DataFrame, table_numbers: Sequence[int] = FILM_TABLES
) -> DataFrame:
    """Extract the title and date text from each row of the selected tables, locating columns by header name."""
    return _numbered(
        pages, lambda page: _extract_table_entries(page, table_numbers), "entry_no"
    ).drop("entry_no")


def extract_catalog_entries(
    pages: DataFrame, table_numbers: Sequence[int] = FILM_TABLES
) -> DataFrame:
    """Extract each page's entries with `release_date` and `date_text`, numbering list entries before table entries."""

    def make_entry_mapper(origin: str) -> Callable[[Column], Column]:
        return lambda entry: F.struct(
            entry["title"].alias("title"),
            F.lit(origin).alias("origin"),
            entry["date_text"].alias("date_text"),
            (
                entry["section_year"] if origin == "list" else F.lit(None).cast("int")
            ).alias("section_year"),
        )

    def extract_all_entries(page: Column) -> Column:
        list_items = F.transform(_extract_list_entries(page), make_entry_mapper("list"))
        return F.concat(
            list_items,
            F.transform(
                _extract_table_entries(page, table_numbers), make_entry_mapper("table")
            ),
        )

    release_date = parse_release_date(F.col("date_text"), F.col("section_year")).alias(
        "release_date"
    )
    entries = _numbered(pages, extract_all_entries, "entry_no")
    return entries.select(
        "page_id", "entry_no", "title", "origin", release_date, "date_text"
    )


def _numbered(
    pages: DataFrame, extract: Callable[[Column], Column], position_col: str
) -> DataFrame:
    marked_pages = with_pushdown_barrier(pages, "page", mark_tags(F.col("html")))
    exploded = marked_pages.select(
        "page_id", F.posexplode(extract(F.col("page"))).alias(position_col, "found")
    )
    return exploded.select("page_id", position_col, "found.*")


def _extract_year_headings(page: Column) -> Column:
    def parse_heading(span: Column) -> Column:
        return F.struct(
            attribute(span, "id").alias("anchor"), text_content(span).alias("heading")
        )

    def is_single_year(heading: Column) -> Column:
        return heading["anchor"].rlike(f"^({LIST_DECADE}|{TABLE_DECADE})") & ~heading[
            "heading"
        ].contains("\N{EN DASH}")

    def is_heading(span: Column) -> Column:
        return attribute(span, "class").rlike(rf"(?<!\S){HEADING_CLASS}(?!\S)")

    spans = F.filter(elements(page, "span"), is_heading)
    return F.filter(F.transform(spans, parse_heading), is_single_year)


def _extract_list_entries(page: Column) -> Column:
    def parse_list(ordered_list: Column, list_no: Column, heading: Column) -> Column:
        def parse_item(item: Column, item_no: Column) -> Column:
            return F.struct(
                list_no.alias("list_no"),
                item_no.alias("item_no"),
                extract_first_year(heading["heading"]).alias("section_year"),
                text_content(F.get(elements(item, "i"), 0)).alias("title"),
                extract_first_direct_text(item).alias("date_text"),
            )

        return F.transform(elements(ordered_list, "li", may_nest=False), parse_item)

    headings = F.filter(
        _extract_year_headings(page),
        lambda heading: heading["anchor"].startswith(LIST_DECADE),
    )
    entry_lists = let(
        elements(page, "ol"),
        lambda lists: F.transform(
            headings, lambda heading, k: parse_list(F.get(lists, k), k, heading)
        ),
    )
    return _flatten_titled_entries(entry_lists)


def _extract_table_entries(page: Column, table_numbers: Sequence[int]) -> Column:
    def parse_table(table: Column, table_no: Column, headers: Column) -> Column:
        def parse_row(cells: Column, row_no: Column) -> Column:
            def get_cell_text(header: str) -> Column:
                return text_content(
                    F.get(cells, F.array_position(headers, header).cast("int") - 1)
                )

            return F.struct(
                table_no.alias("table_no"),
                row_no.alias("row_no"),
                get_cell_text(TITLE_HEADER).alias("title"),
                get_cell_text(DATE_HEADER).alias("date_text"),
            )

        rows = F.transform(
            elements(table, "tr", may_nest=False),
            lambda row: elements(row, "td", may_nest=False),
        )
        return F.transform(F.filter(rows, lambda cells: F.size(cells) > 0), parse_row)

    def parse_table_if_selected(table: Column, table_no: Column) -> Column:
        header_texts = F.transform(elements(table, "th", may_nest=False), text_content)
        entries = let(
            header_texts, lambda headers: parse_table(table, table_no, headers)
        )
        return F.when(table_no.isin(*table_numbers), entries)

    tables = F.filter(
        elements(page, "table"), lambda table: attribute(table, "class") == TABLE_CLASS
    )
    return _flatten_titled_entries(F.transform(tables, parse_table_if_selected))


def _flatten_titled_entries(entry_lists: Column) -> Column:
    return F.filter(
        F.flatten(F.array_compact(entry_lists)),
        lambda entry: entry["title"].isNotNull(),
    )
