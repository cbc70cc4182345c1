"""HTML element, attribute and text extraction using built-in Spark string functions.

`mark_tags` preprocesses a page once: it blanks comments and scripts and replaces tag brackets with reserved sentinel
characters. The other functions operate on this marked text, where a literal '<' or a quoted '>' is unambiguous.

Regular expressions cannot track nesting depth. When elements of the same name are nested, `mark_tags` also pairs their
start and end tags and prefixes both tag names with a numeric pair ID, which is used to find the matching end tag.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodreel.functions.text import find_all, trim_whitespace
from moodreel.functions.values import let, prefix_sums

# Sentinel tag delimiters: Unicode noncharacters reserved for internal use.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"
_TAG = f"{_OPEN}[^{_CLOSE}]*+{_CLOSE}"
_NAME = rf"([a-z][^\s/{_CLOSE}]*+)"
_ANY_PAIR_NUMBER = r"\d*+"

_MARKUP = r"""(?isx)
      <!--(?:-?>|.*?(?:--!?>|\z))
    | <(script|style)[\s/>].*?(?:</\1(?=[\s/>])[^>]*>|\z)
    | <[!?][^>]*>
    | <(/?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>
"""

_NAMES_WITHOUT_SEMICOLON = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
_ENTITY_OR_TEXT = rf"[^&]+|&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+;|{_NAMES_WITHOUT_SEMICOLON})?"
_NAMED_ENTITIES = json.dumps({f"&{name}": text for name, text in html5.items()})
# HTML decodes numeric entities 128 to 159 as Windows-1252, where that encoding defines them.
_WINDOWS_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def mark_tags(html: Column) -> Column:
    """Convert HTML to marked text. Comments, scripts and styles become empty tags, which still terminate a text node."""
    backref = r"\1"
    nesting_pattern = f"(?i){_tag_pattern(_NAME)}(?={_content_pattern(backref)}{_tag_pattern(backref)}{_content_pattern(backref)}{_tag_pattern('/' + backref)})"

    def number_nested_tags(page: Column) -> Column:
        nested_names = F.array_distinct(find_all(page, nesting_pattern, 1))
        return let(
            nested_names,
            lambda names: F.when(
                F.size(names) > 0, _number_tag_pairs(page, names)
            ).otherwise(page),
        )

    return let(
        F.regexp_replace(html, _MARKUP, f"{_OPEN}$2{_CLOSE}"), number_nested_tags
    )


def elements(marked_html: Column, name: str, may_nest: bool = True) -> Column:
    """Extract the start tag and content of each element whose tag name matches the regex `name`, in document order.

    Pass `may_nest=False` for list items, rows and cells, which are implicitly closed when the next one starts.
    """
    content_pattern = _content_pattern(name, r"\2" if may_nest else _ANY_PAIR_NUMBER)
    return find_all(
        marked_html,
        f"(?i)(?=({_tag_pattern(name, f'({_ANY_PAIR_NUMBER})')}{content_pattern}))",
        1,
    )


def attribute(element: Column, name: str) -> Column:
    """Return the decoded value of an element's attribute, or an empty string if the attribute is missing."""
    any_value = rf"""(?:"[^"]*+"|'[^']*+'|[^\s{_CLOSE}]*+)"""
    preceding_attributes = rf"(?:[^\s/={_CLOSE}]++(?:\s*+=\s*+{any_value})?+[\s/]*+)+?"
    value = rf"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s{_CLOSE}]*+)"""
    return decode_entities(
        F.regexp_extract(
            element, rf"(?i)\A{preceding_attributes}{name}\s*+=\s*+{value}", 1
        )
    )


def text_content(element: Column) -> Column:
    """Return all text inside an element, decoded and trimmed."""
    return trim_whitespace(decode_entities(F.regexp_replace(element, _TAG, "")))


def extract_first_direct_text(element: Column) -> Column:
    """Return an element's first direct child text node, decoded and trimmed, or null if there is none."""
    id_ref, name_ref = r"\1", r"\2"
    child_pattern = (
        _tag_pattern(_NAME, f"({_ANY_PAIR_NUMBER})")
        + _content_pattern(name_ref, id_ref)
        + _tag_pattern(f"/{name_ref}", id_ref)
    )
    text_nodes = find_all(
        element, rf"(?i)\A{_TAG}(?:{child_pattern}|{_TAG})*+([^{_OPEN}]+)", 3
    )
    return trim_whitespace(decode_entities(F.get(text_nodes, 0)))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML character entities."""
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string, string>")

    def decode_token(token: Column) -> Column:
        entity = F.when(token.startswith("&#"), _decode_numeric_entity(token)).when(
            token.startswith("&"), entity_map[token]
        )
        return F.coalesce(entity, token)

    def decode_text(raw_text: Column) -> Column:
        decoded = F.array_join(
            F.transform(find_all(raw_text, _ENTITY_OR_TEXT), decode_token), ""
        )
        return F.when(raw_text.contains("&"), decoded).otherwise(raw_text)

    return let(text, decode_text)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, r"(?i)\A&#x?0*([0-9a-f]{1,7});?\z", 1)
    code_point = (
        F.when(entity.ilike("&#x%"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )

    def decode(code: Column) -> Column:
        is_valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        # Spark's `char` only supports codes up to 255. The UTF-32 decoder consumes a leading BOM, so prepend one.
        character = F.decode(F.unhex(F.format_string("0000feff%08x", code)), "UTF-32")
        return (
            F.when(
                code.between(128, 159),
                F.substring(F.lit(_WINDOWS_CHARACTERS), code - 127, 1),
            )
            .when(is_valid, character)
            .otherwise("\ufffd")
        )

    return let(code_point, decode)


def _tag_pattern(name: str, pair_id: str = _ANY_PAIR_NUMBER) -> str:
    return rf"{_OPEN}{pair_id}{name}(?=[\s/{_CLOSE}])[^{_CLOSE}]*+{_CLOSE}"


def _content_pattern(name: str, pair_id: str = _ANY_PAIR_NUMBER) -> str:
    """Build a regex matching everything up to the next start or end tag with the given name and pair ID."""
    return rf"(?:[^{_OPEN}]++|{_OPEN}(?!{pair_id}/?{name}[\s/{_CLOSE}]))*+"


def _number_tag_pairs(page: Column, names: Column) -> Column:
    """Assign pair IDs to matching tags. Sorting by name and per-name depth puts each start tag just before its end tag."""

    def parse_tag(segment: Column, position: Column) -> Column:
        name = F.lower(
            F.regexp_extract(segment, rf"(?i)\A/?{_NAME}[^{_CLOSE}]*+{_CLOSE}", 1)
        )
        depth_delta = (
            F.when(name == "", 0).when(segment.startswith("/"), -1).otherwise(1)
        )
        return F.struct(
            name.alias("name"),
            position.alias("place"),
            depth_delta.alias("step"),
            segment.alias("piece"),
        )

    def sort_by_depth(tags: Column) -> Column:
        def add_level(tag: Column, depth_after: Column) -> Column:
            level = F.struct(
                tag["name"], F.greatest(depth_after, depth_after - tag["step"])
            )
            return F.struct(level.alias("level"), tag.alias("tag"))

        return F.sort_array(F.zip_with(tags, prefix_sums(tags["step"]), add_level))

    def assign_pair_ids(entries: Column) -> Column:
        def prepend_pair_id(entry: Column, index: Column) -> Column:
            tag = entry["tag"]
            candidate = F.get(entries, index + entry["tag"]["step"])
            is_paired = (tag["step"] != 0) & (candidate["level"] == entry["level"])
            pair_id = F.when(
                is_paired, F.least(index, index + tag["step"]).cast("string")
            ).otherwise("")
            return F.struct(
                tag["place"].alias("place"),
                F.concat(pair_id, tag["piece"]).alias("piece"),
            )

        return F.sort_array(F.transform(entries, prepend_pair_id))["piece"]

    names_pattern = F.array_join(
        F.transform(names, lambda name: F.regexp_replace(name, r"\p{Punct}", r"\\$0")),
        "|",
    )
    split_pattern = F.concat(
        F.lit(f"(?i){_OPEN}(?=/?(?:"), names_pattern, F.lit(rf")[\s/{_CLOSE}])")
    )
    tags_by_name = F.sort_array(F.transform(F.split(page, split_pattern), parse_tag))
    return F.array_join(let(let(tags_by_name, sort_by_depth), assign_pair_ids), _OPEN)
