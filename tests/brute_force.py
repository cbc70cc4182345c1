"""Slow, single-process reference implementations of the film jobs, built on different tools to verify the library."""

import gzip
import itertools
import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from datetime import date
from functools import cache
from html.parser import HTMLParser

from tests.support import read_table_rows

MONTHS = [date(2000, month, 1).strftime("%B") for month in range(1, 13)]
DATE_FORMATS = ["{M} {d}, {y}", "{d} {M} {y}", "{y}-{m}-{d}", "{M} {y}", "{M} {d}"]
DATE_PART_PATTERNS = {
    "M": f"(?P<m>{'|'.join(MONTHS)})",
    "m": "(?P<m>[0-9]{2})",
    "d": "(?P<d>[0-9]{1,2})",
    "y": "(?P<y>[0-9]{4})",
}


@dataclass
class Element:
    name: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def find(self, name):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                matches += [child] * (child.name == name) + child.find(name)
        return matches

    def __str__(self):
        return "".join(map(str, self.children))

    @property
    def text(self):
        return str(self).strip()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Element("page")]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.stack[-1].children.append(element)
        if tag not in ("br", "hr", "img", "meta"):
            self.stack.append(element)

    def handle_endtag(self, tag):
        if any(element.name == tag for element in self.stack):
            while self.stack.pop().name != tag:
                pass

    def handle_comment(self, data):
        self.stack[-1].children.append(Element("comment"))

    def handle_data(self, data):
        siblings = self.stack[-1].children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        elif self.stack[-1].name not in ("script", "style"):
            siblings.append(data)


def parse_page(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.stack[0]


def headings(page):
    spans = [
        span
        for span in page.find("span")
        if "mw-headline" in span.attributes.get("class", "").split()
        and span.attributes.get("id", "")[:3] in ("200", "201")
        and "\N{EN DASH}" not in span.text
    ]
    return [
        {"heading_no": i, "anchor": span.attributes["id"], "heading": span.text}
        for i, span in enumerate(spans)
    ]


def list_entries(page):
    headings_2000s = [
        heading for heading in headings(page) if heading["anchor"].startswith("200")
    ]
    for list_no, (heading, ordered_list) in enumerate(
        zip(headings_2000s, page.find("ol"))
    ):
        years = [
            int(number)
            for number in re.findall("[0-9]+", heading["heading"])
            if len(number) == 4
        ]
        for item_no, item in enumerate(ordered_list.find("li")):
            if item.find("i"):
                yield {
                    "list_no": list_no,
                    "item_no": item_no,
                    "section_year": years[0] if years else None,
                    "title": item.find("i")[0].text,
                    "date_text": next(
                        (
                            child.strip()
                            for child in item.children
                            if isinstance(child, str)
                        ),
                        None,
                    ),
                }


def table_entries(page):
    tables = [
        table
        for table in page.find("table")
        if table.attributes.get("class") == "wikitable sortable"
    ]
    for table_no, table in list(enumerate(tables))[3:20:2]:
        for row_no, row in enumerate(row for row in table.find("tr") if row.find("td")):
            cells = {
                header.text: cell.text
                for header, cell in reversed(
                    list(zip(table.find("th"), row.find("td")))
                )
            }
            if "Movie" in cells:
                date_text = cells.get("Original airdate")
                yield {
                    "table_no": table_no,
                    "row_no": row_no,
                    "title": cells["Movie"],
                    "date_text": date_text,
                }


def extract_per_page(pages, extract):
    return [
        {"page_id": page["page_id"], **row}
        for page in pages
        for row in extract(parse_page(page["html"]))
    ]


def release_date(text, default_year):
    text = (text or "").replace("\N{NO-BREAK SPACE}", " ")
    matches = [
        re.search(rf"(?<![^\W_]){fmt.format(**DATE_PART_PATTERNS)}(?![^\W_])", text)
        for fmt in DATE_FORMATS
    ]
    first_match = min(
        filter(None, matches),
        key=lambda match: (match.start(), -match.end()),
        default=None,
    )
    parts = {
        "y": default_year,
        "m": "1",
        "d": "1",
        **(first_match.groupdict() if first_match else {}),
    }
    try:
        month = (
            MONTHS.index(parts["m"]) + 1 if parts["m"] in MONTHS else int(parts["m"])
        )
        return date(int(parts["y"]), month, int(parts["d"]))
    except (TypeError, ValueError):
        return None


def catalog_entries(page):
    for entry_no, entry in enumerate([*list_entries(page), *table_entries(page)]):
        yield {
            "entry_no": entry_no,
            "title": entry["title"],
            "origin": "list" if "list_no" in entry else "table",
            "release_date": release_date(entry["date_text"], entry.get("section_year")),
        }


@cache
def catalog(tables_dir):
    return extract_per_page(
        read_table_rows(tables_dir, "listing_pages"), catalog_entries
    )


@cache
def resolved_catalog(tables_dir):
    hits_by_query = {}
    for hit in read_table_rows(tables_dir, "title_candidates"):
        fields = select_fields(hit, "hit_rank", "film_id", "release_year", "title")
        hits_by_query.setdefault(hit["query_text"], set()).add(tuple(fields.values()))

    def find_film_id(text, release_date):
        candidates = sorted(
            hits_by_query.get(text, ()),
            key=lambda hit: [(value is None, value) for value in hit],
        )
        if len(candidates) == 1:
            return candidates[0][1]
        for _, film_id, year, title in candidates:
            if title is not None and title.lower() == text.lower():
                return (
                    film_id
                    if year is None
                    or (release_date and abs(year - release_date.year) <= 1)
                    else None
                )
        return None

    def resolve_entry(entry):
        stripped_title = re.sub(r"\[[^)]*\]", "", entry["title"]).strip()
        query_texts = (
            [entry["title"]]
            if entry["title"] in hits_by_query
            else [stripped_title, re.sub(r"\([^)]*\)", "", stripped_title).strip()]
        )
        results = (
            (find_film_id(text, entry["release_date"]), text) for text in query_texts
        )
        film_id, text = next(
            (result for result in results if result[0] is not None), (None, None)
        )
        return {
            **select_fields(entry, "page_id", "entry_no", "title", "release_date"),
            "film_id": film_id,
            "matched_text": text,
        }

    return [resolve_entry(entry) for entry in catalog(tables_dir)]


def select_fields(row, *names):
    return {name: row[name] for name in names}


def gunzip(data):
    try:
        return gzip.decompress(data) if data else None
    except (OSError, EOFError, zlib.error):
        return None


@cache
def subtitle_contents(tables_dir):
    files_by_film = {}
    for suffix, read in ((".gz", gunzip), (".txt", bytes)):
        for name, data in (
            file.values() for file in read_table_rows(tables_dir, "subtitle_files")
        ):
            if name.endswith(suffix) and read(data) is not None:
                files_by_film[name.removesuffix(suffix)] = {
                    "file_name": name,
                    "content": read(data).decode(errors="replace"),
                }
    return [{"film_id": film_id, **file} for film_id, file in files_by_film.items()]


def clean_line(raw_line):
    line = raw_line.strip(" -").replace("<i>", "").replace("</i>", "")
    if line.isdecimal() or line.count(" --> ") == 1:
        return None
    is_all_caps = any(map(str.isupper, line)) and not any(map(str.islower, line))
    line = re.sub(
        r"(?s)\A\.\.\..?(.?)",
        lambda match: match[1].lower(),
        line.lower() if is_all_caps else line,
    )
    return re.sub(r"\[\S+\]:", "", line.strip(".") if line.endswith("...") else line)


def build_transcript(content):
    lines = [clean_line(line.decode()) for line in content.encode().splitlines()]
    return re.sub(
        " +",
        lambda match: " " * math.ceil(len(match[0]) / 4),
        " ".join(x for x in lines if x is not None),
    )


@cache
def transcripts(tables_dir):
    return {
        file["film_id"]: build_transcript(file["content"])
        for file in subtitle_contents(tables_dir)
    }


def tokenize_words(text):
    return [
        "".join(chars)
        for is_word, chars in itertools.groupby(
            text, lambda c: c.isalpha() or c.isdecimal()
        )
        if is_word
    ]


@cache
def lexicon(tables_dir):
    return {row["word_form"]: row for row in read_table_rows(tables_dir, "lexicon")}


def get_lexicon_value(tables_dir, word_form, column):
    return lexicon(tables_dir).get(word_form, {}).get(column)


def title_lemmas(tables_dir, title):
    return [
        (get_lexicon_value(tables_dir, word.lower(), "lemma") or word).lower()
        for word in tokenize_words(title)
    ]


@cache
def lemmas(tables_dir):
    def lemmatize(film_id, text):
        non_person_words = [
            word
            for word in tokenize_words(text)
            if not get_lexicon_value(tables_dir, word.lower(), "is_person")
        ]
        all_lemmas = [
            get_lexicon_value(tables_dir, word.lower(), "lemma") or word
            for word in non_person_words
        ]
        filtered_lemmas = [
            lemma
            for lemma in all_lemmas
            if len(lemma) > 1 and not get_lexicon_value(tables_dir, lemma, "is_stop")
        ]
        return {
            "film_id": film_id,
            "lemmas": all_lemmas,
            "filtered_lemmas": filtered_lemmas,
        }

    return [lemmatize(*film) for film in transcripts(tables_dir).items()]


def prune_terms(documents, column):
    doc_freqs = Counter(
        term for document in documents for term in set(document[column])
    )
    ranked = sorted(doc_freqs.items(), key=lambda pair: (-pair[1], pair[0]))
    return {term: n for term, n in ranked if 30 <= n <= len(documents) / 2}


@cache
def term_counts(tables_dir):
    documents = lemmas(tables_dir)
    vocabulary = set(list(prune_terms(documents, "lemmas"))[:1500])
    return {
        document["film_id"]: Counter(
            term for term in document["lemmas"] if term in vocabulary
        )
        for document in documents
    }


@cache
def tfidf(tables_dir):
    documents = lemmas(tables_dir)
    doc_freqs = prune_terms(documents, "filtered_lemmas")

    def compute_weights(terms):
        counts = Counter(term for term in terms if term in doc_freqs)
        weights = {
            term: n * (math.log((1 + len(documents)) / (1 + doc_freqs[term])) + 1)
            for term, n in counts.items()
        }
        l2_norm = math.hypot(*weights.values())
        return {term: weight / l2_norm for term, weight in weights.items()}

    return {
        document["film_id"]: compute_weights(document["filtered_lemmas"])
        for document in documents
    }
