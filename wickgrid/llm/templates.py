"""Tokenize text into a template in which numbers, names and units are replaced by typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickgrid.llm.expressions import let

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PLACEHOLDERS = (NUMBER, NAME, UNIT)

# Matches a word, a number with separators, one character of an unspaced script, or a unit symbol next to a number.
# The most common alternative comes first and trailing spaces are consumed, so the other alternatives are rarely tried.
_TOKEN_PATTERN = (
    r"(\p{LC}++(?:\p{M}++\p{LC}*+)*+|[0-9]++(?:[.,][0-9]++)*+|[\u3040-\u9fff]|[\p{L}\p{M}&&[^\u3040-\u9fff]]++"
    r"|[$€£¥](?=[0-9])|[%°](?<=[0-9].))[ .,]*+"
)

# English number words.
_NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen"
    " eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
# Currency, time, length, weight and volume units: first those with regular plurals, then symbols and other forms.
_REGULAR_UNITS = (
    "dollar cent euro pound second minute hour day week month year millimeter millimetre centimeter centimetre meter"
    " metre kilometer kilometre yard mile milligram gram kilogram ounce ton tonne milliliter millilitre liter litre cup"
    " pint quart gallon acre hectare degree"
).split()
_OTHER_UNITS = "$ € £ ¥ % ° percent yen inch inches foot feet mm cm km ft mg kg lb lbs oz ml mph kph".split()
# Words that often start an English sentence and should not be treated as names when capitalized.
_SENTENCE_STARTERS = (
    "the an this that these those there it he she we they you his her its their each every all some if when while after"
    " before then but and so in on at for from with by to of as how what which who where why is are was were do does"
    " did can find compute calculate solve let suppose given"
).split()


def _uppercase_words(*word_lists: list[str]) -> list[str]:
    return [word.upper() for words in word_lists for word in words]


def _to_template_token(token: Column, folded: Column) -> Column:
    numbers = _uppercase_words(_NUMBER_WORDS)
    units = _uppercase_words(
        _REGULAR_UNITS, [f"{unit}s" for unit in _REGULAR_UNITS], _OTHER_UNITS
    )
    is_name = (
        folded.startswith(token.substr(1, 1))
        & (token != folded)
        & ~folded.isin(_uppercase_words(_SENTENCE_STARTERS))
    )
    return (
        F.when(
            folded.isin(numbers + units),
            F.when(folded.isin(numbers), NUMBER).otherwise(UNIT),
        )
        .when(token.between("a", "{"), folded)
        .when(token.between("0", ":"), NUMBER)
        .when(is_name, NAME)
        .otherwise(folded)
    )


def tokenize_with_template(text: Column) -> Column:
    """Tokenize text into a struct of two aligned arrays: uppercased ``literal`` tokens and their ``template`` tokens.

    Null text is treated as empty. Punctuation and whitespace act only as delimiters. A name is a word that starts with
    a capital letter and contains at least one lowercase letter.
    """

    def build_token_struct(tokens: Column, literal: Column) -> Column:
        return F.struct(
            literal.alias("literal"),
            F.zip_with(tokens, literal, _to_template_token).alias("template"),
        )

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN_PATTERN), 1),
        lambda tokens: let(
            F.transform(tokens, lambda token: F.upper(token)),
            lambda literal: build_token_struct(tokens, literal),
        ),
    )
