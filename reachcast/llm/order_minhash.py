"""Order MinHash fingerprints: document signatures that follow edit distance.

A text's k-mers are runs of five words, numbered by occurrence so that a repeat
is a k-mer of its own. Their hashes fall into bins by their leading bits. Each
bin selects its two smallest hashes, puts them in text order and hashes the
pair. Two texts share a bin's value only where they share k-mers in the same
order, so moved passages lower the likeness as edits do.

Everything is built from array functions on the row, without exploding k-mers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachcast.llm.text import free_name, words_of

KMER_WORDS = 5
BIN_BITS = 6
# A sorted number holds a hash above and the place in the text below.
PLACE_BITS = 24


def _place_part(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(-(1 << PLACE_BITS))).bitwiseOR(_place_part(place))


def _hash_part(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _kmers(words: Column, step: Column) -> Column:
    """Packed k-mers in order of hash; a text of fewer words has one k-mer, one without words none.

    Places are counted in steps of so many words.
    """
    last = F.greatest(F.size(words) - KMER_WORDS, F.lit(0))
    hashed = F.transform(F.sequence(F.lit(0), last), lambda at: _packed(
        F.xxhash64(*[F.get(words, at + k) for k in range(KMER_WORDS)]), F.floor(at / step)))
    return F.when(F.size(words) > 0, F.sort_array(hashed)).otherwise(F.array().cast("array<bigint>"))


def _numbered(kmers: Column, starts: Column) -> Column:
    """Hashes of k-mer and occurrence number; `starts` are the places where equal k-mers begin."""
    def occurrence(packed: Column, nth: Column) -> Column:
        return F.when(nth == 0, packed).otherwise(_packed(F.xxhash64(_hash_part(packed), nth), packed))

    def run(start: Column, at: Column) -> Column:
        end = F.coalesce(F.get(starts, at + 1), F.size(kmers))
        return F.transform(F.slice(kmers, start + 1, end - start), occurrence)

    return F.sort_array(F.flatten(F.transform(starts, run)))


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add `name`, the signature of column `text` as an array of integers, one per filled bin.

    A null or empty text has an empty signature. Equal texts have equal ones.
    """
    words, step, kmers, starts, least = (free_name(df, f"{name}_{x}") for x in ("words", "step", "kmers", "starts", "least"))
    k = F.col(kmers)
    same = lambda at: _hash_part(F.get(k, at)) == _hash_part(F.get(k, at - 1))
    # Texts of up to 2^PLACE_BITS words have steps of one word; all others keep their order step by step.
    df = df.withColumn(words, words_of(F.col(text))).withColumn(step, F.shiftright(F.size(words), PLACE_BITS) + 1)
    df = df.withColumn(kmers, _kmers(F.col(words), F.col(step))).drop(words, step)
    places = F.when(F.size(k) > 0, F.sequence(F.lit(0), F.size(k) - 1)).otherwise(F.array().cast("array<int>"))
    df = df.withColumn(starts, F.filter(places, lambda at: (at == 0) | ~same(at)))
    # Without a repeated k-mer every occurrence number is 0 and the hashes stay as they are.
    df = df.withColumn(kmers, F.when(F.size(starts) == F.size(k), k).otherwise(_numbered(k, F.col(starts)))).drop(starts)

    bin_of = lambda packed: F.shiftrightunsigned(packed, 64 - BIN_BITS)
    df = df.withColumn(least, F.filter(k, lambda x, at: (at < 2) | (bin_of(x) != bin_of(F.get(k, at - 2))))).drop(kmers)
    chosen = F.col(least)

    def signature(x: Column, at: Column) -> Column:
        """The bin's value at its smallest k-mer; null at its second."""
        after, before = F.get(chosen, at + 1), F.get(chosen, at - 1)
        second = F.when(bin_of(after) == bin_of(x), after)
        pair = F.when(_place_part(second) < _place_part(x), F.xxhash64(_hash_part(second), _hash_part(x))).otherwise(
            F.xxhash64(_hash_part(x), _hash_part(second)))
        value = F.shiftleft(bin_of(x), 16).bitwiseOR(pair.bitwiseAND(F.lit(0xFFFF))).cast("int")
        return F.when((at == 0) | (bin_of(before) != bin_of(x)), value)

    return df.withColumn(name, F.array_compact(F.transform(chosen, signature))).drop(least)


def likeness(left: Column, right: Column) -> Column:
    """The share of bins on which two signatures agree, 0 to 1; two empty signatures are alike."""
    larger = F.greatest(F.size(left), F.size(right))
    return F.when(larger == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / larger)


def as_text(signature: Column) -> Column:
    """A signature as a string: six hexadecimal digits per bin."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x), 6, "0"))), "")
