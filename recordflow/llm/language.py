"""Identify languages with interpolated Kneser-Ney models of character sequences.

Texts become letters in lower case with one blank between words.  Runs of
`ORDER` characters are counted per language over all labelled documents.  The
counts of shorter runs are numbers of distinct left neighbours, as Kneser and
Ney count them.  The counts form one table with all runs of all languages.  Texts ask
it for the runs they have and find them in a sorted array of keys, so scoring is
a search and a sum.

A text gets the language of the lowest cross-entropy per character.  Its score
is calibrated on labelled documents, so texts below a score can be rejected.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from recordflow.llm.fluency import squeezed, unsqueezed
from recordflow.llm.tables import read
from recordflow.llm.textbytes import text_chunks
from recordflow.session import checkpoint_dir, written

ORDER = 5
BITS = 12  # of a character's key; letters before U+1000 have keys of their own
DISCOUNT = 0.75
KEY_BITS = ORDER * BITS  # a run's length stands above them
FIT_ROWS = 4000  # labelled documents that calibrate the score
FLUSH = 1 << 20
CHUNK_BYTES = 2 << 20  # of text in hand at once
PART_BYTES = 64 << 20  # of text that asks for its runs together


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all characters, 0 for what is between words, and each text's first one.

    Every text starts with a 0, and one more ends the last.
    """
    stops = (data & 0xC0) != 0x80
    first = np.concatenate([[0], np.cumsum(stops)])[offsets]
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    seen = np.zeros(0x110000, bool)
    seen[codes] = True
    fold = np.zeros(0x110000, np.uint16)
    for code in np.flatnonzero(seen):
        letter = chr(code)
        if letter.isalpha():
            fold[code] = (ord(letter.lower()[0]) - 1) % ((1 << BITS) - 1) + 1
    keys = np.insert(fold[codes], first, 0)
    first = first + np.arange(len(first))
    keep = np.ones(len(keys), bool)
    keep[1:] = (keys[1:] != 0) | (keys[:-1] != 0)
    keep[first] = True
    index = np.concatenate([[0], np.cumsum(keep)])
    return keys[keep], index[first]


def runs(keys: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The key of the run that ends at each character; runs may reach into the text before."""
    out = np.zeros(len(keys), np.uint64)
    for back in range(order):
        out[back:] |= keys[: len(keys) - back].astype(np.uint64) << np.uint64(BITS * back)
    return out


def _inside(first: np.ndarray, order: int) -> np.ndarray:
    """Whether the run that ends at each character starts in the same text."""
    inside = np.ones(first[-1], bool)
    for k in range(order - 1):
        at = first[:-1] + k
        inside[at[at < first[1:]]] = False
    return inside


def count_runs(labelled: DataFrame) -> DataFrame:
    """(lang, run, count) over all texts of columns `lang` and `text`."""
    schema = pa.schema([("lang", pa.string()), ("run", pa.int64()), ("count", pa.int64())])

    def flush(found: dict[str, list]) -> pa.RecordBatch:
        parts = {lang: _summed(parts) for lang, parts in found.items()}
        langs = pa.array(np.repeat(np.array(list(parts), object), [len(k) for k, _ in parts.values()]), pa.string())
        return pa.RecordBatch.from_arrays([langs, *(pa.array(np.concatenate([p[i] for p in parts.values()]).astype(np.int64)) for i in (0, 1))], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        held = 0
        for batch in batches:
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            for at, data, offsets in text_chunks(batch["text"], CHUNK_BYTES):
                keys, first = letters(data, offsets)
                of_text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                found_runs, inside = runs(keys[: first[-1]]), _inside(first, ORDER)
                names, number = np.unique(langs[at : at + len(offsets) - 1].astype(str), return_inverse=True)
                for n, lang in enumerate(names):
                    part = np.unique(found_runs[inside & (number[of_text] == n)], return_counts=True)
                    found.setdefault(lang, []).append(part)
                    held += len(part[0])
                if held > FLUSH:
                    found = {lang: [_summed(parts)] for lang, parts in found.items()}
                    held = sum(len(p[0][0]) for p in found.values())
                    if held > FLUSH // 2:
                        yield flush(found)
                        found, held = {}, 0
        if found:
            yield flush(found)

    return labelled.select("lang", "text").mapInArrow(count, "lang string, run long, count long").groupBy("lang", "run").agg(F.sum("count").alias("count"))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(inverse, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)


@dataclass
class Model:
    """The languages, and per key and language what Kneser-Ney smoothing needs to know of a run.

    A key names a run and its length.  `count` is how often the run occurs, or in how
    many distinct surroundings if it is short; `total` and `kinds` are the sum and
    number of the counts of the runs that continue it by one character.
    """

    languages: list[str]
    facts: DataFrame | None = None
    scale: float = 1.0


def _mask(order: int) -> int:
    return (1 << BITS * order) - 1


def run_facts(counted: DataFrame) -> DataFrame:
    """(key, lang, count, total, kinds) of all runs of up to `ORDER` characters, from the counts of the longest."""
    parts, zero = [], F.lit(0).cast("long")
    for order in range(ORDER, 0, -1):
        if order < ORDER:  # a shorter run counts once for every distinct character to its left
            counted, _ = written(counted.groupBy("lang", F.col("run").bitwiseAND(F.lit(_mask(order))).alias("run")).agg(F.count("*").alias("count")))
        parts.append(counted.select((F.col("run") + F.lit(order << KEY_BITS)).alias("key"), "lang", "count", zero.alias("total"), zero.alias("kinds")))
        context = F.shiftright("run", BITS) + F.lit((order - 1) << KEY_BITS)
        parts.append(counted.groupBy(context.alias("key"), "lang").agg(zero.alias("count"), F.sum("count").alias("total"), F.count("*").alias("kinds")))
    return reduce(DataFrame.unionByName, parts).groupBy("key", "lang").agg(*(F.sum(c).alias(c) for c in ("count", "total", "kinds")))


def _ends(first: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Per text the number of its longest runs; per shorter length, texts with few of those and where their first such run ends."""
    lengths = np.diff(first)
    counts = np.maximum(lengths - ORDER + 1, 0)
    few = [np.flatnonzero((counts < ORDER) & (lengths >= order)) for order in range(1, ORDER)]
    return counts, [(texts, first[texts] + order) for order, texts in enumerate(few)]


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)  # for whole numbers faster than np.unique
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _needed(found: np.ndarray, inside: np.ndarray, ends: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Per length from 1, the distinct runs that the chances of a chunk's runs are made of."""
    needed = [_distinct(found[inside])]
    for order in range(ORDER - 1, 0, -1):
        mask = np.uint64(_mask(order))
        needed.append(_distinct(np.concatenate([needed[-1] & mask, found[ends[order - 1][1]] & mask])))
    return needed[::-1]


def _keys(runs_of_length: np.ndarray, order: int) -> np.ndarray:
    return (runs_of_length + np.uint64(order << KEY_BITS)).astype(np.int64)


def _unpacked(chunks: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for keys, first in zip(chunks["letters"], chunks["first"]):
        yield unsqueezed(keys.as_py()).astype(np.uint16), unsqueezed(first.as_py()).astype(np.int64)


def _asked(chunks: pa.Table) -> pa.Table:
    """The keys that decide how likely the texts of one part are."""
    asked = np.zeros(0, np.int64)
    for keys, first in _unpacked(chunks):
        needed = _needed(runs(keys), _inside(first, ORDER), _ends(first)[1])
        both = [k for order, own in enumerate(needed, 1) for k in (_keys(own, order), _keys(own >> np.uint64(BITS), order - 1))]
        asked = _distinct(np.concatenate([asked, *both]))
    return pa.table({"part": np.full(len(asked), chunks["part"][0].as_py()), "key": asked})


def _log_chances(needed: list[np.ndarray], facts: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Per length from 0, the log-probabilities of the last characters of the needed runs in one language."""

    def known(keys: np.ndarray, *names: str) -> list[np.ndarray]:
        if not len(facts["key"]):
            return [np.zeros(len(keys)) for _ in names]
        at = np.minimum(np.searchsorted(facts["key"], keys), len(facts["key"]) - 1)
        return [np.where(facts["key"][at] == keys, facts[name][at], 0) for name in names]

    chances = [np.array([1.0 / (1 << BITS)])]
    for order, own in enumerate(needed, 1):
        (count,) = known(_keys(own, order), "count")
        total, kinds = known(_keys(own >> np.uint64(BITS), order - 1), "total", "kinds")
        left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        shorter = np.searchsorted(needed[order - 2], own & np.uint64(_mask(order - 1))) if order > 1 else np.zeros(len(own), np.int64)
        chances.append(np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1) + left * chances[-1][shorter])
    return [np.log(chance) for chance in chances]


def _chunk_entropies(keys: np.ndarray, first: np.ndarray, facts: list[dict[str, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Per text and language the cross-entropy per character, and per text whether it has a letter."""
    found, inside = runs(keys), _inside(first, ORDER)
    counts, ends = _ends(first)
    needed = _needed(found, inside, ends)
    place = np.searchsorted(needed[-1], found[inside])
    before = np.concatenate([[0], np.cumsum(inside)])[first]
    sums = np.zeros((len(counts), len(facts)))
    for lang, known in enumerate(facts):
        logs = _log_chances(needed, known)
        total = np.concatenate([[0.0], np.cumsum(logs[-1][place])])
        sums[:, lang] = total[before[1:]] - total[before[:-1]]
        # Texts with few of the longest runs are scored by their first shorter ones too.
        for order, (texts, at) in enumerate(ends, 1):
            sums[texts, lang] += logs[order][np.searchsorted(needed[order - 1], found[at] & np.uint64(_mask(order)))]
    for texts, _ in ends:
        counts[texts] += 1
    some = np.concatenate([[0], np.cumsum(keys != 0)])
    return -sums / np.maximum(counts, 1)[:, None], some[first[1:]] > some[first[:-1]]


def _bucketed(parts: DataFrame) -> DataFrame:
    """`parts` as a table in buckets by part, which grouping by part reads without a shuffle."""
    spark, name = parts.sparkSession, f"parts_{secrets.token_hex(16)}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts.write.bucketBy(buckets, "part").option("path", f"{checkpoint_dir(spark).rstrip('/')}/{name}").saveAsTable(name)
    return spark.table(name)


def cross_entropies(documents: DataFrame, model: Model) -> DataFrame:
    """(row, entropies, has_letter): every row without its text, and its cross-entropies per character by language.

    Texts become compressed letters and are put together in parts.  Each part asks once for the facts of the runs
    it has, so no task holds more of the model than its own texts need.
    """
    width = len(model.languages)
    others = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    rows = documents.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), "text")

    number = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch["text"], CHUNK_BYTES):
                (keys, first), size = letters(data, offsets), len(offsets) - 1
                own = pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), batch["row"][at : at + size])
                packed = [pa.array([squeezed(values)]) for values in (keys[: first[-1]], first)]
                yield pa.RecordBatch.from_arrays([pa.array([secrets.randbelow(number)]), own, *packed], names=["part", "rows", "letters", "first"])

    def score(chunks: pa.Table, facts: pa.Table) -> pa.Table:
        facts = facts.sort_by("key")
        lang = facts["lang"].to_numpy()
        columns = {name: facts[name].to_numpy() for name in ("key", "count", "total", "kinds")}
        by_lang = [{name: values[lang == n] for name, values in columns.items()} for n in range(width)]
        found = [_chunk_entropies(keys, first, by_lang) for keys, first in _unpacked(chunks)]
        entropies = np.concatenate([e for e, _ in found])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(entropies) + 1) * width, pa.int32()), pa.array(entropies.ravel()))
        return pa.table([chunks["rows"].combine_chunks().flatten(), lists, pa.array(np.concatenate([h for _, h in found]))], names=["row", "entropies", "has_letter"])

    packed = [StructField("rows", ArrayType(rows.schema["row"].dataType)), StructField("letters", BinaryType()), StructField("first", BinaryType())]
    parts = _bucketed(rows.mapInArrow(divide, StructType([StructField("part", LongType()), *packed])))
    by_part = parts.groupBy("part")
    replies = by_part.applyInArrow(_asked, "part long, key long").join(model.facts, "key")
    schema = StructType([StructField("row", parts.schema["rows"].dataType.elementType), StructField("entropies", ArrayType(DoubleType())), StructField("has_letter", BooleanType())])
    return by_part.cogroup(replies.groupBy("part")).applyInArrow(score, schema)


def learn(documents: DataFrame, is_labelled: Column) -> Model:
    """A model of all documents where `is_labelled` holds and `lang` is known.

    It keeps every run of every language, as a table that grows with the texts.
    Repeated rows count each time.  The score is calibrated on the whole texts of
    the `FIT_ROWS` documents with the smallest hashes.
    """
    labelled = documents.where(is_labelled & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted, delete = written(count_runs(labelled))
    languages = sorted(row["lang"] for row in counted.select("lang").distinct().collect())
    if not languages:
        return Model([])
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    facts, _ = written(run_facts(counted.withColumn("lang", number)))
    delete()
    model = Model(languages, facts)
    model.scale = _scale(labelled, model)
    return model


def _scale(labelled: DataFrame, model: Model) -> float:
    """The scale at which scores of whole labelled texts are the chances that they are right."""
    chosen = F.xxhash64("doc_id", "text")
    last = labelled.select(chosen.alias("h")).orderBy("h").limit(FIT_ROWS).agg(F.max("h")).first()[0]
    sample = cross_entropies(labelled.where(chosen <= last).select("lang", "text"), model).where("has_letter").select("row.lang", "entropies").toArrow()
    own = np.searchsorted(model.languages, sample["lang"].to_numpy().astype(str))
    entropies = sample["entropies"].combine_chunks().flatten().to_numpy().reshape(len(own), len(model.languages))
    losses = {}
    for scale in 2.0 ** np.arange(-2, 8):
        chances = np.exp(-scale * (entropies - entropies.min(axis=1, keepdims=True)))
        chances = chances[np.arange(len(own)), own] / chances.sum(axis=1)
        losses[float(scale)] = -np.log(np.maximum(chances, 1e-9)).sum()
    return min(losses, key=losses.get)


def identify(documents: DataFrame, model: Model, reject_below: float = 0.0) -> DataFrame:
    """`documents` without `text`, with `lang_pred` and `score`, the calibrated chance that it is right.

    Texts that are null, without a letter, or scored below `reject_below` are
    `und`; the first two have score 0, as has every text if no language is known.
    Of equally likely languages the first by code point is taken.  Repeated rows are
    each kept, and get the same result.  A text is held whole by one task.  Other
    columns stay, except those named like the two new ones.  An empty table stays empty.
    """
    documents = documents.drop("lang_pred", "score")
    if not model.languages:
        return documents.drop("text").select("*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    least = F.array_min("entropies")
    total = F.aggregate("entropies", F.lit(0.0), lambda total, e: total + F.exp(-model.scale * (e - least)))
    score = F.when(F.col("has_letter"), 1 / total).otherwise(0.0)
    best = F.element_at(F.array(*map(F.lit, model.languages)), F.array_position("entropies", least).cast("int"))
    found = F.when(F.col("has_letter") & (score >= reject_below), best).otherwise("und")
    kept = [F.col(f"row.`{name}`") for name in documents.columns if name != "text"]
    return cross_entropies(documents, model).select(*kept, found.alias("lang_pred"), score.alias("score"))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = learn(documents, ~held_out)
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score")
