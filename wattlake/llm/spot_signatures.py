"""Document fingerprints from spot signatures.

Running text is full of common words; menus, links and other page furniture are not.  So each common word
is an anchor, and the chain of up to three content words that follows it is a signature.  A document's
fingerprint is its set of signatures.  Sets are compared by Jaccard similarity, unless their
lengths alone show that they can't be alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHAIN = 3
LEAST_LIKENESS = 0.05
# Articles, pronouns, prepositions, conjunctions and forms of "to be" in English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be been but by for from had has have he her his in is it not of on or she that the their they this to was were which with you "
    "aber als auch auf aus bei das dem den der des die ein eine einer er es für ich im ist mit nicht sich sie sind und von war wie zu zum zur "
    "au aux avec ce dans des du elle en est et il la le les leur mais ne ou par pas pour que qui se son sur un une "
    "al como con del el ella era los las lo más no o para pero por se sin su una y"
)


def spots(text: Column, common: str = COMMON_WORDS, chain: int = CHAIN) -> Column:
    """Sorted numbers of the different signatures of a text.

    Case and everything but letters and digits are ignored.  A text with words but no signature has one for all its words;
    a text that is null or without words has none.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    anchor = f"(?:{'|'.join(sorted(set(common.split())))})(?= |$)"
    found = F.regexp_extract_all(words, F.lit(rf"(?<![^ ])({anchor}(?: (?!{anchor})[^ ]+){{1,{chain}}})"), F.lit(1))
    found = F.when(F.size(found) > 0, found).when(words != "", F.array(words)).otherwise(F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.transform(found, lambda spot: F.xxhash64(spot).bitwiseAND((1 << 32) - 1))))


def fingerprint(spots: Column) -> Column:
    """A set of signatures as text: hexadecimal numbers with spaces between."""
    return F.array_join(F.transform(spots, lambda spot: F.lower(F.hex(spot))), " ")


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two sets of signatures, from 0 to 1; two empty sets are alike.

    The shorter set's length over the longer one's is an upper bound.  If that is below `least`, the sets fall in length
    ranges that are never compared, and the likeness is 0.
    """
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(long == 0, 1.0).when(short < least * long, 0.0).otherwise(common / (short + long - common))
