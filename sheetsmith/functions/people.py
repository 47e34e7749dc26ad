"""Repairs of customer emails and names, as native expressions (no Python worker).

The repairs delete characters; they never guess.  Two consequences are kept on purpose because the
cleaned tables are defined by them: an address with a long or multi-part suffix is cut after the first
two or three letters of its first suffix (``a@mail.example.com`` becomes ``a@mail.exa``), and accented
letters are deleted from names (``JOSÉ`` becomes ``JOS``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetsmith.functions.patterns import WS_CLASS
from sheetsmith.functions.text import as_text, strip_ws


def clean_email(c: Column | str) -> Column:
    """Repair an email address; the result is never null and may still be invalid.

    Null reads as empty and whitespace is deleted.  The text before the first ``@`` keeps
    ``[a-zA-Z0-9._-]``, the text between the first and second ``@`` keeps ``[a-zA-Z0-9.-]``, later
    pieces are dropped, and the domain is cut after the up to three letters that follow its leftmost
    dot followed by two letters.  A well-formed ``user@domain.tld`` passes unchanged, so no branch on
    the strict shape is needed.
    """
    text = F.coalesce(as_text(c), F.lit(""))
    user = F.regexp_replace(F.split_part(text, F.lit("@"), F.lit(1)), r"[^a-zA-Z0-9._-]", "")
    domain = F.regexp_replace(F.split_part(text, F.lit("@"), F.lit(2)), r"[^a-zA-Z0-9.-]", "")
    domain = F.regexp_replace(domain, r"^(.*?\.[a-zA-Z]{2,3}).*\z", "$1")
    return F.concat(user, F.lit("@"), domain)


def _clean_name(c: Column | str, surname: bool) -> Column:
    name = strip_ws(F.coalesce(as_text(c), F.lit("")))
    name = F.translate(name, "-", " ")
    if surname:
        name = F.regexp_replace(name, r"\\([a-zA-Z])", " $1")
    return F.regexp_replace(name, r"(?U)[^a-zA-Z\s\x1c-\x1f]", "")


def clean_first_name(c: Column | str) -> Column:
    """Null reads as empty; strip whitespace; hyphens become spaces; keep ASCII letters and whitespace."""
    return _clean_name(c, surname=False)


def clean_last_name(c: Column | str) -> Column:
    """As :func:`clean_first_name`, and a backslash before an ASCII letter first becomes a space."""
    return _clean_name(c, surname=True)


def recover_surname(first: Column | str, last: Column | str) -> tuple[Column, Column]:
    """Move the last word of a multi-word first name into an empty surname.

    Fires when the stripped surname is empty and the stripped first name contains whitespace: the first
    name is split on whitespace runs, its last word becomes the surname and the rest, joined by single
    spaces, the first name.  Otherwise both are returned unchanged.  Null reads as empty.
    """
    first_c = F.col(first) if isinstance(first, str) else first
    last_c = F.col(last) if isinstance(last, str) else last
    fs = strip_ws(F.coalesce(as_text(first_c), F.lit("")))
    ls = strip_ws(F.coalesce(as_text(last_c), F.lit("")))
    words = F.split(fs, r"(?U)" + WS_CLASS + "+")
    fire = (ls == "") & fs.rlike(r"(?U)" + WS_CLASS)
    new_first = F.when(fire, F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " ")).otherwise(first_c)
    new_last = F.when(fire, F.element_at(words, -1)).otherwise(last_c)
    return new_first, new_last
