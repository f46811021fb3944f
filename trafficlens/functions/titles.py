"""Page-title normalisation as built-in Spark expressions (no Python UDFs).

Log titles are percent-encoded inconsistently: upper and lower-case hex, ``+``
for spaces, raw UTF-8, doubly escaped ``%2525``, stray ``%``.  Three
normalisations are offered:

* :func:`clean_title_ascii` -- the leaderboard grouping key.  ASCII only,
  byte by byte: every escaped non-ASCII byte and every unescaped non-ASCII
  character becomes one space, spaces are halved twice rather than collapsed,
  so double spaces survive and non-Latin titles can clean to ``""``.
* :func:`clean_title_unicode` -- keeps letters, marks and digits of every
  script, so non-Latin titles stay distinct.  Idempotent.
* :func:`canonical_title` -- the page table's form (decoded, ``_`` for spaces,
  namespace prefix split off, first letter upper case) used to match log
  titles to pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A stray ``%`` (not followed by two hex digits) or an escape of a byte of
#: 0x80 or more.  Each match is replaced by one placeholder before decoding, so
#: the decoder only ever sees valid ASCII escapes.
NON_ASCII_OR_STRAY_ESCAPE = r"%(?![0-9A-Fa-f]{2})|%[89A-Fa-f][0-9A-Fa-f]"
STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"
#: Stands in for one undecodable byte; not a space, so halving spaces before
#: the non-word replacement cannot merge it early.  It becomes a space later.
PLACEHOLDER = "?"

REPLACEMENT_CHAR = "�"

#: Namespace prefixes of the page table (exact case) and their numbers.
NAMESPACE_PREFIXES = {"Talk:": 1, "User:": 2, "Project:": 4, "File:": 6, "Category:": 14}


def _halve_spaces(c: Column) -> Column:
    # One left-to-right pass turning each pair of spaces into one space.
    return F.replace(c, F.lit("  "), F.lit(" "))


def clean_title_ascii(c: Column) -> Column:
    """The ASCII grouping key of a raw title.

    Steps: decode ASCII escapes once (``+`` is a space; escapes of non-ASCII
    bytes and stray ``%`` become a placeholder); ``_`` to space; halve spaces;
    every character that is not an ASCII letter or digit to a space; lower
    case; halve spaces again; trim.
    """
    decoded = F.url_decode(F.regexp_replace(c, NON_ASCII_OR_STRAY_ESCAPE, PLACEHOLDER))
    spaced = _halve_spaces(F.translate(decoded, "_", " "))
    # The same characters as [^A-Za-z0-9], which takes several times as long to search for.
    words = F.lower(F.regexp_replace(spaced, r"\P{Alnum}", " "))
    return F.trim(_halve_spaces(words))


def decode_utf8_title(c: Column) -> Column:
    """Percent-decode once as UTF-8, keeping stray ``%`` literally.

    ``+`` becomes a space; invalid byte sequences become U+FFFD.
    """
    return F.url_decode(F.regexp_replace(c, STRAY_PERCENT, "%25"))


def fold_title(c: Column) -> Column:
    """A decoded title in lower case, with one space for each run of anything but letters, marks and digits."""
    return F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{M}\p{N}]+", " "))


def clean_title_unicode(c: Column) -> Column:
    """A Unicode grouping key: decode, lower-case, keep letters/marks/digits.

    Every maximal run of other characters becomes one space; the ends are
    trimmed.  Applying it to its own output changes nothing.
    """
    return fold_title(decode_utf8_title(c))


def clean_title(c: Column, mode: str = "ascii") -> Column:
    if mode == "ascii":
        return clean_title_ascii(c)
    if mode == "unicode":
        return clean_title_unicode(c)
    raise ValueError(f"unknown cleaning mode {mode!r}; use 'ascii' or 'unicode'")


def _count(c: Column, s: str) -> Column:
    """How often ``s`` occurs."""
    return (F.length(c) - F.length(F.replace(c, F.lit(s), F.lit("")))) / len(s)


def canonical_title(c: Column, decoded: Column | None = None) -> tuple[Column, Column]:
    """``(namespace, title)`` of a raw log title in the page table's form.

    Decodes once as UTF-8 (stray ``%`` kept), turns spaces into ``_``, splits
    off a leading namespace prefix (exact case; namespace 0 otherwise) and
    upper-cases the first character.  When the escaped bytes are not valid
    UTF-8 both parts are null, so the title matches no page.  ``decoded`` may
    pass an already decoded column (:func:`decode_utf8_title` of ``c``).
    """
    decoded = decode_utf8_title(c) if decoded is None else decoded
    # Invalid UTF-8 shows up as replacement characters the raw text did not
    # spell out (literally or as the escape of U+FFFD itself).
    spelled = _count(c, REPLACEMENT_CHAR) + _count(F.upper(c), "%EF%BF%BD")
    valid = _count(decoded, REPLACEMENT_CHAR) <= spelled
    underscored = F.translate(decoded, " ", "_")
    namespace = F.lit(0)
    rest = underscored
    for prefix, number in reversed(list(NAMESPACE_PREFIXES.items())):
        has = F.startswith(underscored, F.lit(prefix))
        namespace = F.when(has, F.lit(number)).otherwise(namespace)
        rest = F.when(has, F.substring(underscored, len(prefix) + 1, 1 << 30)).otherwise(rest)
    title = F.concat(F.upper(F.substring(rest, 1, 1)), F.substring(rest, 2, 1 << 30))
    return (F.when(valid, namespace).cast("int"), F.when(valid, title))
