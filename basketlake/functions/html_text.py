"""The text of one element of an HTML page, found without leaving the JVM.

The patterns never backtrack over markup, so their cost is linear in the length of the page.
"""

import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    create_map,
    get,
    length,
    lit,
    lpad,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from basketlake.functions.evaluation import let

# Java tests a list of characters much faster than a class that contains another, such as \s.
_SPACE = r" \t\n\f\r"
_NAME_END = rf"(?=[{_SPACE}/>])"
_VALUE = rf""""[^"]*+"|'[^']*+'|[^{_SPACE}>]*+"""
_ATTRIBUTE = rf"[^{_SPACE}/>][^{_SPACE}/>=]*+(?:\s*+=\s*+(?:{_VALUE}))?+"
_ATTRIBUTES = rf"(?:[{_SPACE}]++|{_ATTRIBUTE}|/(?!>))*+"
_TAG_REST = rf"(?:>|{_ATTRIBUTES}(?:/?>|\z))"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT_OR_STYLE = "|".join(
    rf"<(?i:{tag}){_NAME_END}{_TAG_REST}.*?(?:</(?i:{tag}){_NAME_END}{_TAG_REST}|\z)"
    for tag in ("script", "style")
)
_MARKUP = rf"{_COMMENT}|{_SCRIPT_OR_STYLE}|</?[a-zA-Z]{_TAG_REST}|<[!?][^>]*+>?"

# Named characters that can be part of a number or of the space around it.
_NAMED_ENTITIES = {
    f"&{name}": text for name, text in html5.items() if re.fullmatch(r"[\s.,+-]+", text)
}
_CHARACTER_REFERENCE = r"\A(?:&#\d++;?|&#[xX]\p{XDigit}++;?|&\w++;|&nbsp)"


def _character_or_entity_pattern(character: str) -> str:
    """A pattern for a character as itself or as a character reference."""
    names = [
        name for name, text in html5.items() if text == character and name.endswith(";")
    ]
    numbers = (
        rf"#0*+{ord(character)}(?!\d);?+",
        rf"#(?i:x0*+{ord(character):x})(?!\p{{XDigit}});?+",
    )
    return rf"(?:\Q{character}\E|&(?:{'|'.join([*numbers, *names])}))"


def extract_element_text(html: Column, tag: str, attribute: str, value: str) -> Column:
    """All text inside the first ``tag`` whose ``attribute`` is ``value``; null if there is none.

    Names ignore case, nested elements count, and comments, scripts and styles are neither
    searched nor part of the text. An element that is never closed runs to the end of the page.
    """
    exact = "".join(map(_character_or_entity_pattern, value))
    wanted = (
        rf"""(?i:\Q{attribute}\E)\s*+=\s*+(?:"{exact}"|'{exact}'|{exact}(?=[\s>]))"""
    )
    opening = rf"<(?i:{tag}){_NAME_END}(?:[\s/]++|(?!{wanted}){_ATTRIBUTE})*+{wanted}"
    before = rf"(?:[^<]++|(?!{opening})(?:{_MARKUP}|<))*+"
    # The content ends at the next tag of its kind if that one closes. Otherwise it takes counting.
    content = rf"(?:[^<]++|(?!</?(?i:{tag}){_NAME_END})(?:{_MARKUP}|<))*+(?:(?=</)|.*)"
    search = rf"(?s)\A{before}{opening}{_ATTRIBUTES}(?:/>|>({content}))"
    rest = get(regexp_extract_all(html, lit(search), 1), 0)
    same_tag = rf"(</?(?i:{tag})){_NAME_END}{_ATTRIBUTES}>"
    return _truncate_at_closing_tag(
        regexp_replace(rest, rf"(?s){same_tag}|{_MARKUP}", "$1"), tag
    )


def _truncate_at_closing_tag(text: Column, tag: str) -> Column:
    """Cut a text whose only markup is ``<tag`` and ``</tag`` where the outer element closes."""
    opens = f"(?i)<{tag}"

    def take(state: Column, piece: Column) -> Column:
        depth = state["depth"] + regexp_count(piece, lit(opens)) - 1
        longer = struct(
            concat(state["text"], piece).alias("text"), depth.alias("depth")
        )
        return when(state["depth"] > 0, longer).otherwise(state)

    return aggregate(
        split(text, f"(?i)</{tag}"),
        struct(lit("").alias("text"), lit(1).alias("depth")),
        take,
        lambda state: regexp_replace(state["text"], opens, ""),
    )


def decode_number_characters(text: Column) -> Column:
    """Decode numeric character references, and the named ones that a number can contain."""

    def decode(plain: Column) -> Column:
        pieces = transform(split(plain, "(?=&)"), _decode_leading_character)
        return when(plain.contains("&"), array_join(pieces, "")).otherwise(plain)

    return let(text, decode)


def _decode_leading_character(piece: Column) -> Column:
    written = regexp_extract(piece, _CHARACTER_REFERENCE, 0)
    decimal = regexp_extract(written, r"\A&#0*(\d{1,7});?\z", 1)
    hexadecimal = regexp_extract(written, r"\A&#[xX]0*(\p{XDigit}{1,6});?\z", 1)
    code = coalesce(decimal.try_cast("int"), conv(hexadecimal, 16, 10).try_cast("int"))
    is_character = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    numbered = when(is_character, F.decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"))
    names = create_map(
        *(lit(text) for pair in _NAMED_ENTITIES.items() for text in pair)
    )
    character = coalesce(numbered, try_element_at(names, written), written)
    return concat(character, substr(piece, length(written) + 1))
