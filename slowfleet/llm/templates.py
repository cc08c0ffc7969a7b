"""Text normalization into templates, with numbers, names and units replaced by typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER, NAME, UNIT = PLACEHOLDERS = ("<number>", "<name>", "<unit>")

TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,:/]\p{N}++)*+|[\p{Sc}%°]"

# English numbers written as words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
# Units of length, mass, volume, time, currency and proportion. Plurals ending in "s" also match.
UNIT_NAMES = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile milligram gram
    kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon second minute hour day week
    month year cent dollar euro degree""".split()
# Unit abbreviations, symbols and irregular forms.
UNIT_SYMBOLS = "mm cm m km inch inches ft foot feet mph mg g kg oz lb lbs ml l ms sec min h hr yen percent % °".split()
UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS]
# English words that often begin a sentence and are not treated as names when capitalised.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can did do does each every find for from
    given he her his how i if in is it its let of on she so some suppose that the their then there these they this to
    was we what when where which while who why with you""".split()


def with_template(df: DataFrame, text: Column) -> DataFrame:
    """Add two aligned array columns: the lowercased `words` and their `template`. Punctuation is dropped.

    Each word is classified independently of its context, so a passage has the same template wherever
    it appears. Any capitalised word is treated as a name unless it is a common sentence opener.
    """
    return (
        df.withColumn("tokens", F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "words", _canonicalize_token))
        .drop("tokens")
    )


def _canonicalize_token(token: Column, word: Column) -> Column:
    """Return the token's placeholder, or its lowercase form if none applies.

    Cheap checks run first so that plain lowercase words skip the regex matching.
    """
    return (
        F.when(word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .when((token >= "a") & (token < "{") | word.isin(SENTENCE_OPENERS), word)
        .when(token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
        .when(token.rlike(r"^\p{N}"), NUMBER)
        .when(token.rlike(r"^\p{Sc}"), UNIT)
        .otherwise(word)
    )
