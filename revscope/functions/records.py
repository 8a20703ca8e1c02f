"""The raw revision record format, defined as one parsing expression per field.

A record has thirteen lines of tokens separated by single spaces. Each line starts with a tag::

    REVISION <article id> <revision id> <title> <timestamp> <editor> [<editor id>]
    CATEGORY <name> ...
    ...

Fields are parsed by position and tags are not validated, so a malformed line affects only its own
fields.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from revscope.functions.names import is_anonymous
from revscope.functions.parsing import (
    parse_date,
    parse_boolean,
    parse_long,
    parse_timestamp,
)

# The leading tag of each line in a record, in order.
LINE_TAGS = (
    "REVISION",
    "CATEGORY",
    "IMAGE",
    "MAIN",
    "TALK",
    "USER",
    "USER_TALK",
    "OTHER",
    "EXTERNAL",
    "TEMPLATE",
    "COMMENT",
    "MINOR",
    "TEXTDATA",
)
MIN_HEADER_TOKENS = 6


class Field(NamedTuple):
    """A field's line tag and parser. The parser takes tokens for header fields and the line text otherwise."""

    tag: str
    read: Callable[[Column], Column]

    @property
    def line(self) -> int:
        """The zero-based index of the field's line within a record."""
        return LINE_TAGS.index(self.tag)


def _strip_tag(line: Column) -> Column:
    return F.get(F.split(line, " ", 2), 1)


def _parse_first_value(line: Column) -> Column:
    return F.get(F.split(line, " ", 3), 1)


def _names(line: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(_strip_tag(line), " "), ""), F.array())


def _parse_free_text(line: Column) -> Column:
    return F.when(line.isNotNull(), F.coalesce(_strip_tag(line), F.lit("")))


FIELDS = {
    "article_id": Field("REVISION", lambda tokens: parse_long(F.get(tokens, 1))),
    "revision_id": Field("REVISION", lambda tokens: parse_long(F.get(tokens, 2))),
    "title": Field("REVISION", lambda tokens: F.get(tokens, 3)),
    "ts_text": Field("REVISION", lambda tokens: F.get(tokens, 4)),
    "day": Field("REVISION", lambda tokens: parse_date(F.get(tokens, 4))),
    "edited_at": Field("REVISION", lambda tokens: parse_timestamp(F.get(tokens, 4))),
    "editor": Field("REVISION", lambda tokens: F.get(tokens, 5)),
    "editor_id": Field("REVISION", lambda tokens: F.get(tokens, 6)),
    "is_anonymous": Field("REVISION", lambda tokens: is_anonymous(F.get(tokens, 5))),
    "category_line": Field("CATEGORY", lambda line: F.coalesce(line, F.lit(""))),
    "categories": Field("CATEGORY", _names),
    "images": Field("IMAGE", _names),
    "main_links": Field("MAIN", _names),
    "talk_links": Field("TALK", _names),
    "user_links": Field("USER", _names),
    "user_talk_links": Field("USER_TALK", _names),
    "other_links": Field("OTHER", _names),
    "external_links": Field("EXTERNAL", _names),
    "templates": Field("TEMPLATE", _names),
    "comment_text": Field("COMMENT", _parse_free_text),
    "is_minor": Field("MINOR", lambda line: parse_boolean(_parse_first_value(line))),
    "text_size": Field("TEXTDATA", lambda line: parse_long(_parse_first_value(line))),
}
LIST_FIELDS = tuple(name for name, field in FIELDS.items() if field.read is _names)


def header_tokens(record_col: str = "record_text") -> Column:
    """Split the first line into tokens. Trailing spaces are ignored; a double space yields an empty token."""
    return F.split(F.rtrim(F.substring_index(record_col, "\n", 1)), " ")


def is_valid_header(tokens: Column) -> Column:
    """Return whether the header has all tokens through the editor. Null input gives false, not null."""
    return F.get(tokens, MIN_HEADER_TOKENS - 1).isNotNull()


def is_valid_record(record_col: str = "record_text") -> Column:
    """Return whether the record has a valid header, which is its only required part."""
    return is_valid_header(header_tokens(record_col))


def has_expected_tags(record_col: str = "record_text") -> Column:
    """Return whether the record has exactly the expected lines, each starting with the correct tag."""
    return F.col(record_col).rlike(
        r"\A" + r"\n".join(rf"{tag}(?: [^\n]*+)?" for tag in LINE_TAGS) + r"\z"
    )


def record_digest(record_col: str = "record_text") -> Column:
    """Return the 32-byte SHA-256 digest of the full record text, for deduplication."""
    return F.unhex(F.sha2(record_col, 256))
