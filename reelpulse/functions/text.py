"""Text analysis for the film search index.

Tokens are maximal runs of Unicode letters and digits (an inner apostrophe
stays, so possessives reach the possessive filter). After lower-casing, the
chain is: English stop words, English (Porter) stemmer, English possessive
filter, Russian stop words, Russian (Snowball) stemmer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from reelpulse.functions.stemmers import porter, russian

TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:['’][\p{L}\p{N}]+)*"
WORD_PATTERN = r"[\p{L}\p{N}]+"

# English stop words of the standard search-engine English analyzer.
ENGLISH_STOP_WORDS = frozenset(
    "a an and are as at be but by for if in into is it no not of on or such that the their then there these "
    "they this to was will with".split())

# Russian stop words of the Snowball project's Russian list.
RUSSIAN_STOP_WORDS = frozenset(
    "и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее мне было вот от "
    "меня еще нет о из ему теперь когда даже ну вдруг ли если уже или ни быть был него до вас нибудь опять уж "
    "вам ведь там потом себя ничего ей может они тут где есть надо ней для мы тебя их чем была сам чтоб без "
    "будто чего раз тоже себе под будет ж тогда кто этот того потому этого какой совсем ним здесь этом один "
    "почти мой тем чтобы нее сейчас были куда зачем всех никогда можно при наконец два об другой хоть после "
    "над больше тот через эти нас про всего них какая много разве три эту моя впрочем хорошо свою этой перед "
    "иногда лучше чуть том нельзя такой им более всегда конечно всю между".split())


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def words(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0)


def analyze_token(token: str) -> str | None:
    """The indexed term of one lower-cased token, or None when a stop filter drops it."""
    if token in ENGLISH_STOP_WORDS:
        return None
    t = porter(token)
    if t.endswith(("'s", "’s")):
        t = t[:-2]
    if t in RUSSIAN_STOP_WORDS:
        return None
    t = russian(t)
    return t or None


@pandas_udf(T.StringType())
def _analyze_tokens(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else analyze_token(v))


# Marked non-deterministic so that Catalyst keeps the call where it is written
# (after the distinct) instead of pushing filters on its result below it.
analyze_tokens = _analyze_tokens.asNondeterministic()


def osa_distance(a: str, b: str) -> int:
    """Edit distance with insertions, deletions, substitutions and adjacent swaps, each costing 1."""
    n, m = len(a), len(b)
    d = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n + 1):
        d[i][0] = i
    for j in range(m + 1):
        d[0][j] = j
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[n][m]


@pandas_udf(T.IntegerType())
def _osa_distances(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([osa_distance(x, y) for x, y in zip(a, b)], dtype="int32")


# Non-deterministic only to keep Catalyst from re-evaluating it in pushed-down filters.
osa_distances = _osa_distances.asNondeterministic()


def auto_fuzziness(length: Column) -> Column:
    """Allowed edits for a term of ``length`` characters: 0 up to 2, 1 up to 5, else 2."""
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(2)
