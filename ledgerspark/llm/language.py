"""Language of a text: the one whose sample helps most to compress it.

For each language a raw-content zstandard dictionary is filled with labelled
text. The lower-case words of a text are compressed in blocks with every
dictionary, and the language with the smallest total wins. Where the runner-up
is nearly as small, the text is compressed again with more effort; if the margin
stays narrow, the answer is marked as uncertain.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that a language's sample has at most, and bytes taken from each.
SAMPLES, SAMPLE_BYTES = 64, 1500
#: Bytes that are compressed at a time, so that a long text doesn't become its own dictionary.
BLOCK = 2048
#: Compression levels of the first look and of the second, and the margin below which there is a second.
LEVELS, CLOSE = (3, 9), 0.03
UNDETERMINED = "und"


def letters(text: Column) -> Column:
    """The lower-case words of a text, without digits and signs."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))


def learn(documents: DataFrame, text: str = "text", label: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language from labelled ``documents``: at most ``SAMPLES`` times ``SAMPLE_BYTES`` bytes.

    The sample is spread evenly over each language's documents by their hash. Rows
    without a text or label are left out. Languages are expected to be few: their
    dictionaries, 96 kB each, go to every worker. The most frequent language comes
    first and wins ties.
    """
    rows = documents.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(label).alias("lang"), letters(F.col(text)).alias("text"))
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    slot = F.pmod("hash", F.lit(SAMPLES))
    chosen = hashed.groupBy("lang", slot.alias("slot")).agg(F.min("hash").alias("hash"), F.count("*").alias("rows"))  # at most SAMPLES rows a language
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_BYTES) / 2)).cast("int")
    sample = hashed.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "slot", "rows", F.substring("text", middle, F.lit(SAMPLE_BYTES)).alias("text")).distinct()
    found: dict[str, list[tuple[str, int]]] = {}
    for row in sample.orderBy("lang", "slot", "text").collect():
        found.setdefault(row.lang, []).append((row.text, row.rows))
    often = sorted(found, key=lambda lang: -sum(n for _, n in found[lang]))
    return {lang: "\n".join(x for x, _ in found[lang]).encode() for lang in often}


@functools.lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...], level: int) -> list[zstandard.ZstdCompressor]:
    found = []
    for _, content in dictionaries:
        settings = zstandard.ZstdCompressionParameters.from_level(level, dict_size=len(content), source_size=BLOCK, write_content_size=False, write_dict_id=False)
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        found.append(zstandard.ZstdCompressor(dict_data=data, compression_params=settings))
    return found


def _judge(text: bytes, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The best language, and by which part of the second-best size it is smaller."""
    if len(dictionaries) < 2:
        return (dictionaries[0][0], 1.0) if dictionaries else (UNDETERMINED, 0.0)
    for level in LEVELS:
        sizes = sorted((sum(len(c.compress(text[k : k + BLOCK])) for k in range(0, len(text), BLOCK)), place)
                       for place, c in enumerate(_compressors(dictionaries, level)))
        gain = 1 - sizes[0][0] / max(1, sizes[1][0])
        if gain >= CLOSE:
            break
    return dictionaries[sizes[0][1]][0], gain


def identify(text: Column | str, dictionaries: dict[str, bytes], margin: float = 0.01) -> Column:
    """Struct of ``lang`` (the best language), ``score`` (0.5 for a tie to 1) and ``certain``.

    ``certain`` is false where the second language compresses the text to within
    ``margin`` of the best. A text that is null or has no letter is ``und`` with
    score 0; so is any text if no language was learnt.
    """
    held = tuple(dictionaries.items())

    @F.arrow_udf("struct<lang:string,gain:double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [_judge(x.as_buffer().to_pybytes() if x.is_valid else b"", held) for x in batch]
            yield pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["lang", "gain"])

    words = letters(F.col(text) if isinstance(text, str) else text)
    found = judge(words)
    return F.when(F.length(words) > 0, F.struct(found["lang"].alias("lang"), (1 - 0.5 * F.exp(-20 * found["gain"])).alias("score"), (found["gain"] > margin).alias("certain"))).otherwise(
        F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("certain")))
