"""Format-preserving pseudonyms for personal data, with built-in functions only.

A value that passes its validation is replaced by another valid value of the same layout, through a
keyed permutation. Equal values get equal pseudonyms in every document and every run with that key,
different values never collide, and whoever holds the key can undo it. There is no table of values
and no shuffle. The formats are in ``pii_formats.py``.
"""

import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.llm.corpus import document_operator
from orderloom.llm.expressions import let, located_matches, replace_matches
from orderloom.llm.pii_formats import PII_FORMATS, PiiFormat, Permutation
from orderloom.plans.shapes import with_column_no_pushdown

N_ROUNDS = 10

# A value stands apart from ASCII letters and digits, except for a date before a time of day.
_TOKEN_BOUNDARY_TEMPLATE = "(?<![0-9A-Za-z])(?:{})(?:(?![0-9A-Za-z])|(?=T[0-9][0-9]:))"


@document_operator
def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """The documents with pseudonyms in their text, and ``pii``, the places of those.

    ``pii`` lists ``kind``, ``start`` and exclusive ``end`` in code points. A pseudonym is as long
    as its value, so the places hold in both texts. Lookalikes that fail validation, such as a card
    number with a wrong check digit, stay. Like any permutation, this one may map a value to itself,
    with a chance of one in the number of values of its layout.

    Null and empty texts stay as they are, with no places. Each row is rewritten by itself, whatever
    its id or length. A digest of the key is part of the query plan, so guard plans and event logs
    as you guard the key.
    """
    return _rewrite_pii(docs, key, formats, undo=False)


@document_operator
def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Undo ``pseudonymize`` under the same key and formats."""
    return _rewrite_pii(docs, key, formats, undo=True)


def feistel(
    symbols: Column, radices: Column, tweak: Column, key: str, undo: bool
) -> Column:
    """A keyed permutation of all arrays whose element i is a number below ``radices[i]``.

    The even and the odd places are the two halves of a Feistel network. In turns, one half is
    shifted, each element modulo its radix, by SHA-256 values of the key and the other half. So the
    result is in the domain by construction. Different tweaks give unrelated permutations.
    """
    secret = hashlib.sha256(key.encode()).hexdigest()
    turns = list(reversed(range(N_ROUNDS)) if undo else range(N_ROUNDS))

    def shift_half(state: Column, turn: Column) -> Column:
        resting = F.filter(state, lambda _, place: place % 2 != turn % 2).cast(
            "array<string>"
        )

        def shifted(seed: Column, symbol: Column, place: Column) -> Column:
            digest = F.sha2(F.concat(seed, place.cast("string")), 256)
            step = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            moved = F.pmod(
                symbol - step if undo else symbol + step, radices[place]
            ).cast("int")
            return F.when(place % 2 == turn % 2, moved).otherwise(symbol)

        return let(
            F.sha2(
                F.concat_ws(":", F.lit(secret), tweak, turn.cast("string"), resting),
                256,
            ),
            lambda seed: F.transform(
                state, lambda symbol, place: shifted(seed, symbol, place)
            ),
        )

    return F.aggregate(F.lit(turns), symbols.cast("array<int>"), shift_half)


def _rewrite_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], undo: bool
) -> DataFrame:
    if not key or not formats:
        raise ConfigurationError("pseudonyms need a key and at least one format")
    pattern = _TOKEN_BOUNDARY_TEMPLATE.format(
        "|".join(entry.pattern for entry in formats)
    )
    permute = partial(feistel, key=key, undo=undo)

    def judge(match: Column) -> Column:
        offers = (
            _pseudonymize_value(match["value"], entry, permute) for entry in formats
        )
        return F.struct(match.alias("old"), F.coalesce(*offers).alias("new"))

    def place(match: Column) -> Column:
        bounds = (match["old"][name].alias(name) for name in ("start", "end"))
        return F.struct(match["new"]["kind"].alias("kind"), *bounds)

    text = F.col("text")
    judged = with_column_no_pushdown(
        docs, "found", F.transform(located_matches(text, pattern), judge)
    )
    values = F.transform(
        "found", lambda m: F.coalesce(m["new"]["value"], m["old"]["value"])
    )
    new_text = F.when(
        F.size("found") > 0, replace_matches(text, pattern, values)
    ).otherwise(text)
    places = F.transform(
        F.filter("found", lambda match: match["new"].isNotNull()), place
    )
    return judged.withColumns({"text": new_text, "pii": places}).drop("found")


def _pseudonymize_value(
    value: Column, entry: PiiFormat, permute: Permutation
) -> Column:
    """The ``kind`` and the new ``value``, or null unless the value is a valid one of the format."""
    new = F.struct(
        F.lit(entry.kind).alias("kind"), entry.rewrite(value, permute).alias("value")
    )
    return F.when(
        value.rlike(f"^(?:{entry.pattern})$"), F.when(entry.is_valid(value), new)
    )
