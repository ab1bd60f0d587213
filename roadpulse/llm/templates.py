"""Template extraction that replaces numbers, names and units in text with typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# A token is a sequence of letters, a number, or a single unit symbol, kana or Chinese character.
_CJK_RANGES = r"\x{3040}-\x{30ff}\x{4e00}-\x{9fff}"
_TOKEN = (
    rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|\d++(?:[.,/]\d++)*+|[%°$€£¥₹{_CJK_RANGES}]"
)

# Numbers written as words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".split()

# Units of currency, length, mass, volume, time and other measures.
_UNITS = """
    $ € £ ¥ ₹ cent cents dollar dollars euro euros yen rupee rupees
    mm cm m km ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
    millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres
    kilometer kilometers kilometre kilometres
    mg g kg oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes
    ml l liter liters litre litres milliliter milliliters cup cups pint pints gallon gallons
    ms sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months
    year years
    % ° percent degree degrees mph kph kmh watt watts kw kwh volt volts joule joules calorie
    calories kb mb gb tb
""".split()

# Common words that are capitalized at the start of a sentence and must not be treated as names.
_SENTENCE_STARTERS = """
    a after all an and as at before but by calculate compute during each every find for from given
    he her his how if in it its let of on she so suppose that the their then there these they this
    to we what when where which while who why with you
""".split()


def with_template(df: DataFrame) -> DataFrame:
    """Replace `text` with two equal-length arrays: its lowercased `words` and their `template`.

    Punctuation and whitespace are ignored. A token is a name if it starts with an uppercase letter
    followed by a lowercase letter, unless it is a common sentence starter. Tokens are classified
    independently, so a passage has the same template regardless of context.
    """
    tokens = regexp_extract_all(coalesce("text", lit("")), lit(_TOKEN), 0)
    placeholder_sql = rf"""CASE
        WHEN word >= '0' AND word < ':' OR word IN ({_to_sql_list(_NUMBER_WORDS)}) THEN '{NUMBER}'
        WHEN word IN ({_to_sql_list(_UNITS)}) THEN '{UNIT}'
        WHEN word = token OR word IN ({_to_sql_list(_SENTENCE_STARTERS)}) THEN word
        WHEN token RLIKE r'^\p{{Lu}}\p{{Ll}}' THEN '{NAME}'
        ELSE word END"""
    return (
        df.withColumn("tokens", tokens)
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn(
            "template",
            expr(f"zip_with(tokens, words, (token, word) -> {placeholder_sql})"),
        )
        .drop("text", "tokens")
    )


def is_placeholder(token: Column) -> Column:
    """Check whether a template token is a placeholder."""
    return token.startswith("<")


def _to_sql_list(words: list[str]) -> str:
    return ", ".join(f"'{word}'" for word in words)
