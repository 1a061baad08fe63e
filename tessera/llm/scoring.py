"""Log probability of texts under a language model learned from the corpus.

The model gives a document's words and its end, each a token. A token seen in
training after the same word gets its share of what followed that word. Any
other gets its own chance, times the weight kept for new followers. A word's own
chance mixes its frequency with that of its spelling, which a trie of byte
n-grams provides; so words never seen in training have a sensible probability,
too. Every word pair of the training texts counts. The prices of the most
frequent words are broadcast, a bounded number, and the others meet the
documents in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import followers, trie
from tessera.llm.hashing import blocks, split_words
from tessera.llm.storage import corpus_table, stored

ORDER = 3
FREQUENT_WORDS = 200_000
BLOCK_BYTES = 8 << 20
PART_TOKENS = 2_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def count_words(documents: DataFrame) -> DataFrame:
    """Different words of ``documents`` (text, training): (hash, word, n), with ``n`` the count in training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for block in blocks(batch.column(0), 8 << 20):
                words = split_words(block, lower=True)
                counted = np.repeat(training[block.first:block.first + len(words.offsets) - 1], np.diff(words.offsets))
                hashes, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
                n = np.bincount(inverse, counted, len(hashes)).astype(np.int64)
                text = LOWER[block.data].tobytes()
                spelled = [text[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(spelled, pa.binary()), pa.array(n)], ["hash", "word", "n"])

    return (documents.select("text", "training").mapInArrow(count, "hash long, word binary, n long")
            .groupBy("hash", "word").agg(F.sum("n").alias("n")))


def count_grams(words: DataFrame, order: int) -> DataFrame:
    """Byte n-grams up to ``order`` within different training words and their closing space: (gram, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), 4 << 20):
                data, starts = _spaced(block)
                start = np.repeat(starts[:-1], np.diff(starts))
                gram = np.zeros(len(data), np.uint64)
                for size in range(1, order + 1):
                    gram[size - 1:] |= data[:len(data) - size + 1].astype(np.uint64) << np.uint64(8 * (size - 1))
                    whole = np.arange(len(data)) - start >= size - 1
                    found, n = np.unique(gram[whole], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((found | np.uint64(size << 56)).view(np.int64)), pa.array(n)], ["gram", "n"])

    return words.filter("n > 0").select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _spaced(block) -> tuple[np.ndarray, np.ndarray]:
    """A block's words, each closed by a space, and where they start."""
    count = len(block.offsets) - 1
    data = np.full(len(block.data) + count, 32, np.uint8)
    data[np.arange(len(block.data)) + np.repeat(np.arange(count), np.diff(block.offsets))] = block.data
    return data, block.offsets + np.arange(count + 1)


def most_frequent(counted: DataFrame, limit: int) -> DataFrame:
    """The rows of ``counted`` with the largest ``n``, at most ``limit``; rows whose ``n`` is about the same come together.

    The driver sees the number of rows for each size of ``n``, 64 sizes per power of two.
    """
    sized = counted.groupBy(F.floor(64 * F.log2(F.col("n") + 1)).alias("size")).agg(F.count("*").alias("rows"), F.min("n").alias("n"))
    least, rows = None, 0
    for r in sorted(sized.collect(), key=lambda r: -r["size"]):
        rows += r["rows"]
        if rows > limit:
            break
        least = r["n"]
    return counted.filter(F.col("n") >= least) if least is not None else counted.filter("false")


def spell_scores(words: DataFrame, grams: DataFrame, order: int = ORDER) -> Column:
    """Log10 probability of each word's spelling. There are at most 256 ** ``order`` n-grams, whatever the corpus."""
    table = grams.toArrow()
    built = trie.build(table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy(), order)
    shared = words.sparkSession.sparkContext.broadcast(built)

    def spell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = trie.mapped(shared.value)
        for batch in batches:
            scores = [np.zeros(0)]
            for block in blocks(batch, 1 << 20):
                data, starts = _spaced(block)
                scores.append(trie.score(model, data, starts[:-1], starts[1:], order))
            yield pa.array(np.concatenate(scores))

    spell.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(spell, "double")("word")


def frequent_contexts(words: DataFrame, tokens: int, parts: int) -> followers.Frequent:
    """Words that make up more than a quarter of a part's share of all tokens; there are fewer than 4 for each part."""
    share = max(1, tokens // (4 * parts))
    table = words.filter(F.col("n") > share).select("hash", "n").toArrow()
    hashes, n = table["hash"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(hashes)
    return followers.Frequent(hashes[order], n[order], np.minimum(parts, n[order] // share + 1).astype(np.uint32))


def score_documents(documents: DataFrame, training: Column, order: int = ORDER, frequent_words: int = FREQUENT_WORDS,
                    block_bytes: int = BLOCK_BYTES, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Score every text with a model of the texts where ``training`` holds, one row per input row.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.
    Tokens are the words between white space, with A-Z lower-cased, and one end.
    ``base_score`` is that of word frequencies alone, with a tenth of a count
    added to each. A NULL text is empty: just the end. Without training texts
    every token is unknown. Texts are worked on in blocks of about
    ``block_bytes``, and word pairs in parts of about ``part_tokens``.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    ends, size = texts.agg(F.count_if("training"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    words = stored(count_words(texts), "word-counts")
    seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    tokens, kinds = seen[0] + ends, seen[1] + (ends > 0)
    spelling = spell_scores(words, count_grams(words, order), order)
    # Words seen once tell how often a new word is due (Good-Turing); its spelling then decides.
    new = (seen[2] + 1) / (seen[0] + 2)
    stop = (ends + 1) / (tokens + 2)
    chance = (1 - new) * F.col("n") / max(1, seen[0]) + new * F.pow(F.lit(10.0), spelling)
    priced = stored(words.select(
        "hash", "n", F.log10((F.col("n") + 0.1) / (tokens + 0.1 * (kinds + 1))).alias("base"),
        F.log10((1 - stop) * chance).alias("score")), "word-prices")
    frequent = most_frequent(priced, frequent_words).toArrow().sort_by("hash")
    shared = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in frequent.column_names])

    parts = size // (6 * part_tokens) + 1
    contexts = spark.sparkContext.broadcast(frequent_contexts(words, tokens, parts))
    held = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // block_bytes + 1)))
    answered = followers.answer(followers.ask(held, contexts, parts), contexts)

    def price(rows: pa.Table, answers: pa.Table) -> pa.Table:
        known, n, base, score = shared.value
        words = followers.tokens_of(rows["text"])
        # Each word is priced by what the word before says of it, if there is one.
        follows, given = followers.read_answers(answers, followers.pairs_of(words, contexts.value, parts))
        lengths = np.diff(words.offsets)
        last = words.offsets[1:][lengths > 0] - 1
        first = words.offsets[:-1][lengths > 0]
        found, before = np.roll(follows, 1), np.roll(given, 1)
        found[first], before[first] = False, 0.0
        end = np.full(len(lengths), np.log10(stop))
        end[lengths > 0] = given[last] + np.where(follows[last], 0.0, np.log10(stop))

        hashes = words.hashes.view(np.int64)
        at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
        hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        at = at[hit]
        sums = np.zeros((3, len(hashes) + 1))
        sums[0, 1:][hit], sums[1, 1:][hit] = n[at] > 0, base[at]
        sums[2, 1:] = before
        sums[2, 1:][hit] += np.where(found[hit], 0.0, score[at])
        sums = np.diff(np.cumsum(sums, axis=1)[:, words.offsets], axis=1)
        index = pa.array(np.concatenate(([0], np.cumsum(~hit)))[words.offsets], pa.int32())
        rare, alone = (pa.ListArray.from_arrays(index, pa.array(c[~hit])) for c in (hashes, ~found))
        return pa.Table.from_arrays(
            [rows["doc_id"], pa.array(lengths), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2] + end), rare, alone],
            ["doc_id", "words", "known", "base", "score", "rare", "alone"])

    fields = (f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, words long, known long, base double, score double, "
              "rare array<long>, alone array<boolean>")
    scored = held.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(price, fields)
    rows = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rest = (rows.select("row", F.explode(F.arrays_zip("rare", "alone")).alias("w")).select("row", F.col("w.rare").alias("hash"), "w.alone")
            .join(priced, "hash").groupBy("row").agg(
                F.count_if(F.col("n") > 0).alias("more"), F.sum("base").alias("rare_base"),
                F.sum(F.when(F.col("alone"), F.col("score")).otherwise(0.0)).alias("rare_score")))
    end_base = float(np.log10((ends + 0.1) / (tokens + 0.1 * (kinds + 1))))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return rows.join(rest, "row", "left").select(
        "doc_id", (F.col("words") + 1).alias("n_tokens"), (plus("known", "more") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (plus("base", "rare_base") + end_base).alias("base_score"),
        plus("score", "rare_score").alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents, learning from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    documents = corpus_table(spark, root, "documents")
    found = score_documents(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
