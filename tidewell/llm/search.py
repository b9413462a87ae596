"""Ranked lexical search over a length-stratified index.

Long documents weigh a term less than short ones, by a normaliser ``m`` that
grows with the length in coarse steps. Documents of equal ``m`` make a stratum,
so what a term adds to a score depends only on the stratum and on how often the
term occurs (tf): postings are kept by term and tf, and each such impact is
computed once. The greatest tf of every term bounds the score that any document
of the stratum can reach, so strata are visited from the highest bound down and
passed over once a question has enough better answers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.common import if_small, read_documents, settle

#: Terms are runs of ASCII letters and digits and of anything outside ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
#: Terms of a stratum whose postings are kept, and visited, together.
TERMS_AT_ONCE = 1 << 18
#: (question, term) pairs that are put to the whole index in one pass.
PAIRS_AT_ONCE = 1 << 19
SCORES_AT_ONCE = 1 << 17
#: Ways in which the best answers of a question are narrowed down before the last comparison.
WAYS = 64


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def _counted(key: str, terms: bool):
    """Per row: its number of terms ``n`` and, with ``terms``, the distinct ones (a space between) and how often each occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, distinct, times = [], [], []
            for text in batch.column("text"):  # one text at a time: its terms take many times its own memory
                found = terms_of(text.as_buffer().to_pybytes())
                sizes.append(len(found))
                if terms:
                    bag = Counter(found)
                    distinct.append(b" ".join(bag))
                    times.append(np.array([*bag.values()], np.int32).tobytes())
            columns = {key: batch.column(key), "n": pa.array(sizes, pa.int64())}
            if terms:
                columns["terms"] = pa.array(distinct, pa.binary()).cast(pa.string())
                columns["times"] = pa.array(times, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
    return count


def count_terms(rows: DataFrame, key: str, terms: bool = True) -> DataFrame:
    """(key, n, terms, times) of rows with a text; null texts have no terms, and rows without terms are left out."""
    texts = rows.select(F.col(key).cast("long").alias(key), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(_counted(key, terms), f"{key} long, n long" + ", terms string, times binary" * terms).filter("n > 0")


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part of a stratum from its documents, which arrive in order of (m, part)."""
    names = ["m", "part", "docs", "terms", "df", "run_term", "run_tf", "run_size", "postings"]

    def inverted(rows: pa.Table) -> pa.RecordBatch:
        lists = pc.split_pattern(rows.column("terms").combine_chunks(), " ")
        coded = lists.flatten().dictionary_encode()
        code = coded.indices.to_numpy()
        tf = np.frombuffer(b"".join(t.as_buffer() for t in rows.column("times")), np.int32)
        doc = np.repeat(np.arange(len(rows), dtype=np.int32), lists.value_lengths().to_numpy())
        order = np.lexsort((tf, code))
        code, tf, doc = code[order], tf[order], doc[order]
        runs = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (tf[1:] != tf[:-1])))
        one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))
        return pa.RecordBatch.from_arrays(
            [pa.array([rows.column("m")[0].as_py()], pa.int64()), pa.array([rows.column("part")[0].as_py()], pa.int32()),
             one(rows.column("doc_id").combine_chunks(), pa.int64()), one(coded.dictionary, pa.string()),
             one(np.bincount(code), pa.int64()), one(code[runs], pa.int32()), one(tf[runs], pa.int32()),
             one(np.diff(np.append(runs, len(code))), pa.int32()), one(doc, pa.int32())], names)

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        m, part = rows.column("m").to_numpy(), rows.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero((m[1:] != m[:-1]) | (part[1:] != part[:-1])) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield inverted(rows.slice(a, b - a))
        waiting = rows.slice(cuts[-1])
    if waiting is not None and len(waiting):
        yield inverted(waiting)


class StratifiedIndex:
    """An index over all terms of all documents, stored as a table with one row per part of a stratum."""

    def __init__(self, docs: DataFrame):
        """``docs`` has doc_id and text; documents without terms are left out, other columns are ignored."""
        lengths = settle(count_terms(docs, "doc_id", terms=False).groupBy("n").agg(F.count("*").alias("docs")), "lengths")
        self.n_docs, self.n_terms = lengths.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum(F.col("n") * F.col("docs")), F.lit(0))).first()
        m = F.expr(f"50 + (50 * n * {self.n_docs}L) div {max(self.n_terms, 1)}L")
        parts = (lengths.groupBy(m.alias("m")).agg(F.ceil(F.sum(F.col("n") * F.col("docs")) / TERMS_AT_ONCE).cast("int").alias("parts")))
        placed = (count_terms(docs, "doc_id").withColumn("m", m).join(if_small(parts), "m")
                  .withColumn("part", F.pmod(F.xxhash64("doc_id", "n"), "parts").cast("int")))
        self.strata = settle(
            placed.select("m", "part", "doc_id", "terms", "times").repartition("m", "part").sortWithinPartitions("m", "part")
            .mapInArrow(_invert, "m long, part int, docs array<long>, terms array<string>, df array<long>, run_term array<int>,"
                                 "run_tf array<int>, run_size array<int>, postings array<int>"), "index")

    def search(self, questions: DataFrame, best: int = 50) -> DataFrame:
        """The ``best`` highest-scoring documents for each question (item_id, text).

        Returns item_id, rank (from 1), doc_id and score; documents must score
        above 0, and equal scores go by ascending doc_id. A question's terms
        count once each; questions without known terms find nothing, and rows
        that share an item_id are one question.
        """
        pairs = settle(count_terms(questions, "item_id").select("item_id", F.explode(F.split("terms", " ")).alias("term")).distinct(), "questions")
        df = (self.strata.select(F.explode(F.arrays_zip("terms", "df")).alias("t")).select("t.terms", "t.df")
              .join(pairs.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi")
              .groupBy(F.col("terms").alias("term")).agg(F.sum("df").alias("df")))
        weight = F.floor(1000 * F.log((2.0 * self.n_docs + 2) / (2.0 * F.col("df") + 1))).cast("long")
        weighted = settle(pairs.join(df, "term").select("item_id", "term", weight.alias("weight")).filter("weight > 0"), "weights")
        passes = max(1, -(-weighted.count() // PAIRS_AT_ONCE))
        found = None
        for i in range(passes):
            block = weighted.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow()
            some = self.strata.mapInArrow(_visit(block, best), "item_id long, doc_id long, score long")
            found = some if found is None else found.union(some)
        order = [F.desc("score"), "doc_id"]
        for groups in (["item_id", F.pmod("doc_id", F.lit(WAYS))], ["item_id"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).filter(F.col("rank") <= best)
        return found.select("item_id", "rank", "doc_id", "score")


class _Best:
    """The best answers so far to each of a number of questions."""

    def __init__(self, questions: int, best: int):
        self.best = best
        self.least = np.ones(questions, np.int64)  # scores below this no longer matter
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, question: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        self.parts.append(np.stack([question, doc, score]))
        self.size += len(doc)
        if self.size > 4 * self.best * len(self.least):
            self.narrow()

    def narrow(self) -> np.ndarray:
        question, doc, score = np.concatenate(self.parts, axis=1) if self.parts else np.empty((3, 0), np.int64)
        order = np.lexsort((doc, -score, question))
        question, doc, score = question[order], doc[order], score[order]
        starts = np.flatnonzero(np.diff(question, prepend=-1))
        place = np.arange(len(question)) - np.repeat(starts, np.diff(np.append(starts, len(question))))
        last = place == self.best - 1
        self.least[question[last]] = score[last]
        kept = np.stack([question, doc, score])[:, place < self.best]
        self.parts, self.size = [kept], kept.shape[1]
        return kept


def _visit(block: pa.Table, best: int):
    """Scores the documents of index rows for a block of weighted (item_id, term) pairs."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = block.column("item_id").combine_chunks().dictionary_encode()
        terms = block.column("term").combine_chunks().dictionary_encode()
        question, term = (c.indices.to_numpy().astype(np.int64) for c in (items, terms))
        weight = block.column("weight").to_numpy()
        n_questions = len(items.dictionary)
        answers = _Best(n_questions, best)
        for batch in batches:
            strata = []
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                place = pc.index_in(terms.dictionary, value_set=row["terms"].values).fill_null(-1).to_numpy()
                tf = row["run_tf"].values.to_numpy().astype(np.int64)
                impact = 1_000_000_000 * tf // (1000 * tf + 20 * row["m"].as_py())
                of_term = row["run_term"].values.to_numpy()
                highest = np.append(impact[np.append(np.flatnonzero(np.diff(of_term)), len(tf) - 1)], 0)  # last tf of each term
                bound = np.bincount(question, weight * highest[place[term]], n_questions)
                strata.append((bound, place, impact, row))
            for bound, place, impact, row in sorted(strata, key=lambda s: -s[0].max(initial=0)):
                wanted = bound >= answers.least
                pairs = np.flatnonzero(wanted[question] & (place[term] >= 0))
                if len(pairs):
                    _score(answers, question[pairs], place[term[pairs]], weight[pairs], impact, row)
        question, doc, score = answers.narrow()
        yield pa.RecordBatch.from_arrays([items.dictionary.take(pa.array(question)), pa.array(doc), pa.array(score)],
                                         ["item_id", "doc_id", "score"])
    return visit


def _score(answers: _Best, question: np.ndarray, place: np.ndarray, weight: np.ndarray, impact: np.ndarray, row: dict) -> None:
    """Add up what each pair's term gives to the documents of one index row."""
    docs, df = row["docs"].values.to_numpy(), row["df"].values.to_numpy()
    postings = row["postings"].values.to_numpy()
    gives = np.repeat(impact, row["run_size"].values.to_numpy())
    starts = np.cumsum(df) - df
    order = np.argsort(question, kind="stable")
    question, place, weight = question[order], place[order], weight[order]
    asked, local = np.unique(question, return_inverse=True)
    step = max(1, SCORES_AT_ONCE // len(docs))
    for a in range(0, len(asked), step):
        lo, hi = np.searchsorted(local, [a, a + step])
        size = df[place[lo:hi]]
        pair = np.repeat(np.arange(lo, hi), size)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size) + starts[place[pair]]
        # Sums stay far below 2**53, so double-precision addition is exact.
        scores = np.bincount((local[pair] - a) * len(docs) + postings[at], weight[pair] * gives[at]).astype(np.int64)
        hit = np.flatnonzero(scores)
        who = asked[hit // len(docs) + a]
        good = scores[hit] >= answers.least[who]
        answers.add(who[good], docs[hit[good] % len(docs)], scores[hit[good]])


def benchmark_searched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = StratifiedIndex(read_documents(spark, data_dir, "doc_id", "text"))
    return index.search(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
