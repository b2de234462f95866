"""Column expressions for messy text: white space, mis-decoded characters,
money, formatted numbers, free-form dates and column names.

Everything here returns a ``Column`` built from Spark SQL built-ins, so it runs
inside whole-stage code generation, works the same on batch and streaming
DataFrames and never leaves the JVM.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: space, tab, line breaks, no-break space and the other
# Unicode space separators (what \s means in a pattern with (?U)).
SPACES = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Mis-decoded UTF-8 text (read as Windows-1252), in the order the repair applies
# them. Later entries may be shadowed by earlier ones; the order is part of the
# behaviour.
MOJIBAKE_REPAIRS = [
    ("Ã©", "é"), ("Ã¨", "è"), ("Ã ", "à"), ("Ã¢", "â"), ("Ã§", "ç"), ("Ã¼", "ü"),
    ("Ã¶", "ö"), ("Ã¤", "ä"), ("Ã±", "ñ"), ("â€™", "'"), ("â€œ", '"'), ("â€", "—"),
    ('â€"', "–"), ("Â ", " "), ("Â", ""),
]

# Substrings that mark a value as mis-decoded for the quality check.
MOJIBAKE_MARKERS = ["Ã©", "Ã¨", "Ã ", "Ã¢", "â€™", "â€œ", "â€", "Ã§", "Ã¼", "Ã¶", "Ã¤"]

# Currency symbols removed before reading money.
CURRENCY_SYMBOLS = "$€£¥"

# Texts read as booleans by the type classifiers.
BOOLEAN_WORDS = ["true", "false", "yes", "no", "1", "0", "t", "f", "y", "n"]

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same with white space around it, which saves trimming the many texts that are no number.
PADDED_DECIMAL_RE = rf"(?U)\A\s*{DECIMAL_RE[1:-1]}\s*\z"
FLOAT_WORDS_RE = r"(?i)^[+-]?(inf|infinity|nan)$"

# Currency-looking text (symbol first, bracketed, or symbol last).
CURRENCY_PATTERNS = [
    r"^[$€£¥]\s*[\d,]+\.?\d*$",
    r"^\([$€£¥]?\s*[\d,]+\.?\d*\)$",
    r"^[\d,]+\.?\d*\s*[$€£¥]$",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove leading and trailing Unicode white space; inner space stays and
    null stays null. ``F.trim`` alone only removes the ASCII space."""
    return F.btrim(_col(c), F.lit(SPACES))


def trim_column(c) -> Column:
    """``trim_space`` for the values of a column. Most begin and end with a visible ASCII character and
    are passed on as they are, which is much cheaper than looking for each kind of white space."""
    x = _col(c)
    last = x.substr(-1, 1)
    return F.when((x >= "!") & (x < "\x7f") & (last >= "!") & (last < "\x7f"), x).otherwise(trim_space(x))


def figure_like(c, pattern: str, read=trim_space) -> Column:
    """Whether what ``read`` makes of a text matches a ``pattern`` of figures, such as one for numbers,
    money or dates. No text that begins with an ASCII letter does, so those are neither read nor matched."""
    x = _col(c)
    return F.when((x >= "A") & (x < "\x7f"), F.lit(False)).otherwise(read(x).rlike(pattern))


def has_edge_space(c) -> Column:
    """True when the first or last character is Unicode white space."""
    return trim_column(c) != _col(c)


def repair_mojibake(c, drop_lone_circumflex: bool = True) -> Column:
    """Apply the fixed replacement table in order; text it does not cover stays.
    Text without the first character of any entry is passed on as it is."""
    x = out = _col(c)
    for bad, good in MOJIBAKE_REPAIRS:
        if bad == "Â" and not drop_lone_circumflex:
            continue
        out = F.replace(out, F.lit(bad), F.lit(good))
    suspect = reduce(or_, [F.contains(x, F.lit(first)) for first in sorted({bad[0] for bad, _ in MOJIBAKE_REPAIRS})])
    return F.when(suspect, out).otherwise(x)


def has_mojibake(c) -> Column:
    x = _col(c)
    contains_any = lambda texts: reduce(or_, [F.contains(x, F.lit(text)) for text in texts])
    # few values hold the first character of a marker, the others are told by that alone
    return contains_any(sorted({m[0] for m in MOJIBAKE_MARKERS})) & contains_any(MOJIBAKE_MARKERS)


def parse_currency(c) -> Column:
    """Money text to a signed double.

    Brackets or a leading minus make the value negative; currency symbols go;
    when both ',' and '.' occur the later one is the decimal mark; a lone comma is
    the decimal mark only when it is the only comma and two characters follow it;
    everything but digits, '.' and '-' is dropped; text that is then not a
    decimal number gives null. ``transform`` names the text between two steps, so that it is
    worked out once however often the next step looks at it."""
    s0 = trim_space(c)
    bracketed = s0.rlike(r"^\(.*\)$")
    amount = F.translate(F.regexp_replace(s0, r"^\((.*)\)$", "$1"), CURRENCY_SYMBOLS, "")

    def with_point(s: Column) -> Column:
        comma_last = s.rlike(r",[^.]*$") & F.contains(s, F.lit("."))
        dot_last = s.rlike(r"\.[^,]*$") & F.contains(s, F.lit(","))
        lone_decimal_comma = s.rlike(r"^[^,.]*,[^,]{2}$")
        return (F.when(comma_last, F.translate(s, ",.", "."))
                .when(dot_last | ~lone_decimal_comma, F.translate(s, ",", ""))
                .otherwise(F.translate(s, ",", ".")))

    digits = F.transform(F.array(amount), lambda s: F.regexp_replace(with_point(s), r"[^0-9.\-]", ""))
    value = F.transform(digits, lambda s: F.when(s.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"), s.try_cast("double")))
    return F.transform(value, lambda v: F.when(bracketed, -F.abs(v)).otherwise(v))[0]


def to_number(c) -> Column:
    """Lenient reading of formatted numbers used before statistics: brackets
    negate; currency symbols, commas, percent signs, brackets and all white space
    are removed; the rest must be a decimal number with optional sign and
    exponent. Commas are always removed, so European decimals are not read."""
    s0 = trim_space(c)
    bracketed = s0.startswith("(") & s0.endswith(")")
    s1 = F.regexp_replace(s0, r"(?U)[$€£¥,%()\s]", "")
    value = F.when(s1.rlike(DECIMAL_RE), s1.try_cast("double"))
    return F.when(bracketed, -value).otherwise(value)


def strip_number_text(c, percent: bool = False) -> Column:
    """Text with currency symbols, commas, brackets (and optionally '%') and
    all white space removed, as the classifiers test it."""
    return F.translate(_col(c), CURRENCY_SYMBOLS + ",()" + ("%" if percent else "") + SPACES, "")


def is_decimal_text(c) -> Column:
    return _col(c).rlike(DECIMAL_RE)


def is_float_text(c) -> Column:
    """Decimal number or one of Python's float words (inf, infinity, nan)."""
    return _col(c).rlike(DECIMAL_RE) | _col(c).rlike(FLOAT_WORDS_RE)


def is_currency_text(c) -> Column:
    return figure_like(c, "|".join(CURRENCY_PATTERNS))


# ---------------------------------------------------------------- dates ---

_MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """A DATE from text parts, null unless it is a real calendar date. The
    check is arithmetic (month 1-12, day up to the month's last day), so no
    value ever goes through a failing parse."""
    yi, mi, di = y.try_cast("int"), m.try_cast("int"), d.try_cast("int")
    ok_month = (yi >= 1) & (mi >= 1) & (mi <= 12) & (di >= 1)
    last = F.dayofmonth(F.last_day(F.make_date(yi, mi, F.lit(1))))
    return F.when(ok_month, F.when(di <= last, F.make_date(yi, mi, di)))


def _rx(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx)


_YEAR, _MONTH, _DAY = "((?!0000)[0-9]{4})", "(0?[1-9]|1[0-2])", "(0?[1-9]|[12][0-9]|3[01])"
_MONTH2, _DAY2 = "(0[1-9]|1[0-2])", "(0[1-9]|[12][0-9]|3[01])"
_TIME = "(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_MONTH_NAME = rf"\A([A-Za-z]{{3}}) {_DAY}, {_YEAR}\z"


def parse_date_text(c, dayfirst: bool = False) -> Column:
    """Read free-form date text as a DATE, trying in order: ISO date (optionally
    with ' HH:mm:ss' or 'THH:mm:ss'), yyyy/MM/dd, M/d/yyyy, d/M/yyyy, M-d-yyyy,
    d-M-yyyy and 'MMM d, yyyy' (English month abbreviation, any case). The first
    form that gives a real calendar date wins; month-first unless ``dayfirst``.
    Null when no form applies.

    One pattern holds all numeric forms. Its months end at 12 and its days at 31, so a
    form that fits but is no calendar date (April 31) has a day that no other form could
    read as a month."""
    s = trim_space(c)
    month_first, day_first = f"{_MONTH}([/-]){_DAY}\\%d{_YEAR}", f"{_DAY}([/-]){_MONTH}\\%d{_YEAR}"
    two_way = [day_first, month_first] if dayfirst else [month_first, day_first]
    # groups 1-3 and 4-6: year, month, day; 7-10 and 11-14: the two-way forms, with their separator second
    numeric = rf"\A(?:{_YEAR}-{_MONTH2}-{_DAY2}{_TIME}|{_YEAR}/{_MONTH2}/{_DAY2}|{two_way[0] % 8}|{two_way[1] % 12})\z"
    iso = "$1$4$10$14-$2$5$9$11-$3$6$7$13" if dayfirst else "$1$4$10$14-$2$5$7$13-$3$6$9$11"
    at = F.instr(F.lit(_MONTHS), F.lower(_rx(s, _MONTH_NAME, 1)))
    named = F.concat_ws("-", _rx(s, _MONTH_NAME, 3), ((at + 2) / 3).cast("int").cast("string"), _rx(s, _MONTH_NAME, 2))
    return F.when(figure_like(c, numeric), F.regexp_replace(s, numeric, iso).try_cast("date")).when(
        F.contains(_col(c), F.lit(", ")) & s.rlike(_MONTH_NAME) & (at % 3 == 1), named.try_cast("date"))


def normalize_date_text(c, dayfirst: bool = False, output_format: str = "yyyy-MM-dd") -> Column:
    """Rewrite date text in ``output_format``; text that is not a date stays as it was."""
    parsed = parse_date_text(c, dayfirst)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.date_format(parsed, output_format), _col(c)))


def date_in_format(c, input_format: str = "day/month/year") -> Column:
    """Read text as a DATE in one format only: the words day and month stand for one or
    two digits, year for four, anything else for itself. Null unless the whole trimmed
    text is a real calendar date in that format."""
    digits = {"day": "([0-9]{1,2})", "month": "([0-9]{1,2})", "year": "([0-9]{4})"}
    parts = re.split("(day|month|year)", input_format)
    if sorted(parts[1::2]) != sorted(digits):
        raise ValueError("a date format names day, month and year once each")
    pattern = r"\A" + "".join(digits.get(p) or re.escape(p) for p in parts) + r"\z"
    s = trim_space(c)
    group = lambda word: _rx(s, pattern, parts[1::2].index(word) + 1)
    return F.when(s.rlike(pattern), _ymd(group("year"), group("month"), group("day")))


# Date formats recognised by the format report, in the order they are tested.
DATE_FORMAT_PATTERNS = [
    (r"^\d{4}-\d{2}-\d{2}$", "YYYY-MM-DD"),
    (r"^\d{4}/\d{2}/\d{2}$", "YYYY/MM/DD"),
    (r"^\d{2}-\d{2}-\d{4}$", "DD-MM-YYYY or MM-DD-YYYY"),
    (r"^\d{2}/\d{2}/\d{4}$", "DD/MM/YYYY or MM/DD/YYYY"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "D/M/YYYY or M/D/YYYY"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "D-M-YYYY or M-D-YYYY"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "ISO datetime"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "YYYY-MM-DD HH:MM:SS"),
]


def date_format_label(c) -> Column:
    """Label of the first date format the trimmed value matches, else null."""
    s = trim_space(c)
    out = None
    for pattern, label in DATE_FORMAT_PATTERNS:
        out = (F.when(s.rlike(pattern), F.lit(label)) if out is None
               else out.when(s.rlike(pattern), F.lit(label)))
    return out


# Prefix patterns the cleaning classifier uses to call a text column a date.
CLEANING_DATE_PREFIXES = [r"^\d{4}-\d{2}-\d{2}", r"^\d{1,2}/\d{1,2}/\d{2,4}", r"^\d{1,2}-\d{1,2}-\d{2,4}"]
# Prefix patterns of the ambiguous-date check.
CHECK_DATE_PREFIXES = [r"^\d{4}-\d{2}-\d{2}", r"^\d{1,2}/\d{1,2}/\d{4}", r"^\d{1,2}-\d{1,2}-\d{4}"]
AMBIGUOUS_DATE = r"^(0?\d|1[0-2])[/-](0?\d|1[0-2])[/-](\d{4})"


def is_ambiguous_date(c) -> Column:
    """Value starts with a/b/yyyy or a-b-yyyy where both a and b are at most 12."""
    return figure_like(c, AMBIGUOUS_DATE)


# ---------------------------------------------------------------- names ---

SNAKE_RULE = r"^[a-z][a-z0-9_]*$"


def snake_case(c) -> Column:
    """Column name to snake case: symbols to '_', '_' before an upper-case
    letter that follows a lower-case letter or digit, white space runs to '_',
    '_' runs collapsed, '_' stripped at the ends, lower case. Letters and digits
    of any script stay."""
    s = F.regexp_replace(_col(c), r"(?U)[^\w\s]", "_")
    s = F.regexp_replace(s, r"([a-z0-9])([A-Z])", "$1_$2")
    s = F.regexp_replace(s, r"(?U)\s+", "_")
    s = F.regexp_replace(s, r"_+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.lower(s)


def truncate_text(c, max_length: int) -> Column:
    """Text longer than ``max_length`` cut to ``max_length - 3`` characters plus '...'."""
    x = _col(c)
    return F.when(F.length(x) > max_length,
                  F.concat(F.substring(x, 1, max_length - 3), F.lit("..."))).otherwise(x)


def title_words(c) -> Column:
    """'unit_price' -> 'Unit Price'."""
    return F.initcap(F.replace(_col(c), F.lit("_"), F.lit(" ")))


def file_extension(c) -> Column:
    """Lower-cased text after the last '.', '' when there is none."""
    return F.lower(F.regexp_extract(_col(c), r"\.([^./]*)$", 1))
