"""Fingerprints from the content words that follow common ones."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent words of English, German, French and Spanish that carry no content of their own.
COMMON_WORDS = """
a an and are as at be but by can did do does for from had has have he her his how if in is it its more no not of on
one or our out she so than that the their them then there these they this to was we were what when which who will
with would you your
als am an auch auf aus bei bin bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich
im in ist mit nach nicht noch nur oder sich sie sind so über um und uns von vor war was wie wir wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et eux il ils je la le les leur lui mais ne nous on ou où par
pas plus pour que qui sa se ses son sont sur un une vous y à
al como con de del el ella en entre era es esta este fue ha hay la las le lo los más me muy no nos o para pero por
que se ser si sin su sus también un una uno y ya
""".split()

_BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"
#: A marked common word, and behind it two content words with any common ones between them.
_SPOT = r"\* (?=([^ *]++(?: \*)*+ [^ *]++))"
_NEIGHBOURS = r"(?<![^ ])(?=([^ ]++ [^ ]++))"


def add_signatures(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the set of signatures of text columns, as sorted arrays of 32-bit hashes.

    ``columns`` maps the names to add to the text columns; input columns of the
    same names are replaced. Each common word that a content word follows is a
    spot; the next two content words, common ones left out, are its signature.
    So menus, lists and other text without sentences leave few signatures.
    Case, punctuation and white space do not matter, nor does how often or in
    which order signatures come. In a text without any spot, such as one in
    another language, all pairs of neighbouring words are signatures, and a
    single word is one. Null texts and texts without words have an empty set.
    """
    marked = lambda word: F.when(word.isin(sorted(set(COMMON_WORDS))), "*").otherwise(word)
    content = lambda chain: F.hash(F.replace(chain, F.lit(" *"), F.lit("")))
    for name, text in columns.items():
        # One step each: a step that the next one uses twice is then worked out once.
        bare = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS, " "))
        spots = F.regexp_extract_all(F.array_join(F.transform(F.split("_bare", " "), marked), " "), F.lit(_SPOT), F.lit(1))
        chains = (
            F.when(F.size("_spots") > 0, F.col("_spots"))
            .when(F.contains("_bare", F.lit(" ")), F.regexp_extract_all("_bare", F.lit(_NEIGHBOURS), F.lit(1)))
            .otherwise(F.filter(F.array("_bare"), lambda word: word != ""))
        )
        signatures = F.array_sort(F.array_distinct(F.transform(chains, content)))
        docs = docs.withColumn("_bare", bare).withColumn("_spots", spots).withColumn(name, signatures).drop("_bare", "_spots")
    return docs


def fingerprint(signatures: Column) -> Column:
    """Signatures as text, eight hexadecimal digits for each; equal sets give equal texts."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def length_partition(signatures: Column, least: float) -> Column:
    """Partition of a set by its length: sets as alike as ``least`` lie in the same one or in neighbours."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / -log(least))


def likeness(a: Column, b: Column, least: float = 0.75) -> Column:
    """Jaccard similarity of two signature sets where it is at least ``least``, otherwise 0.

    Sets whose lengths lie two or more partitions apart, or whose lengths alone
    keep them below ``least``, are told apart without a look at their members.
    Two empty sets are alike (1); an empty and another one are not (0).
    """
    size_a, size_b = F.size(a), F.size(b)
    near = F.abs(length_partition(a, least) - length_partition(b, least)) <= 1
    possible = near & (F.least(size_a, size_b) >= F.lit(least) * F.greatest(size_a, size_b))
    shared = F.size(F.array_intersect(a, b))
    jaccard = shared / (size_a + size_b - shared)
    return F.when(a == b, 1.0).when(possible, F.when(jaccard >= least, jaccard).otherwise(0.0)).otherwise(0.0)
