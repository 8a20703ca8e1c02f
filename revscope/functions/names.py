"""Column expressions for editor names, name arrays and URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ANONYMOUS_PREFIX = "ip:"


def is_anonymous(editor: Column | str = "editor") -> Column:
    """Return whether the editor is an IP address rather than an account. The check is case-sensitive."""
    return F.startswith(editor, F.lit(ANONYMOUS_PREFIX))


def is_registered(editor: Column | str = "editor") -> Column:
    """Return whether the editor is a registered account, including bots."""
    return ~is_anonymous(editor)


def distinct_names(names: Column | str) -> Column:
    """Remove duplicates, nulls and empty strings from an array. A null array becomes empty."""
    return F.array_except(F.coalesce(names, F.array()), F.array(F.lit(""), F.lit(None)))


def sorted_distinct_names(names: Column | str) -> Column:
    """Return the distinct names in sorted order, so equal sets compare equal as arrays."""
    return F.sort_array(distinct_names(names))


def link_host(link: Column) -> Column:
    """Extract the host from a URL, dropping the scheme, port and any leading ``www.``.

    Only ASCII letters are lowercased, matching DNS case-folding rules.
    """
    host = F.regexp_extract(link, r"\A(?i:https?://)?(?i:www\.)?([^/:?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
