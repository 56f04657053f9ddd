"""Hard negatives: rows of another label that score just below an anchor's own positives.

Every row stores its angles to a few reference directions. By the triangle
inequality these bound the angle between an anchor and each row of a window of
similar rows, so cosine and norms bound their scores. Integer scores are computed
only for windows whose bounds, widened by the rounding error, overlap the scores
that are looked for.

Rows lie in tiles and anchors in blocks, all of bounded size. Each tile meets each
block in one task, which returns only its best rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quai.sources.tables import cut_lineage

#: Reference directions, and the rows they are chosen from. They steer the speed, not the result.
REFERENCES, SAMPLE = 16, 2000
#: Rows in a tile, anchors in a block, and rows in a window.
TILE, BLOCK, WINDOW = 4096, 512, 32
#: More than the error of a stored angle, and of a bound in parts of its norms.
ANGLE_ERROR, BOUND_ERROR = 1e-5, 1e-6
#: Products of norms from which sums in floating point are no longer exact.
EXACT = 2.0**53


def whole_numbers(embeddings: pa.ChunkedArray | pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of ``floor(scale * x)``, and which rows are whole: not null and finite everywhere.

    A vector with fewer than ``size`` components counts as ending in zeros.
    """
    lists = embeddings.combine_chunks() if isinstance(embeddings, pa.ChunkedArray) else embeddings
    counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False), nan=0).astype(np.int64)
    vectors = np.zeros((len(counts), size))
    vectors[np.arange(size) < counts[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    usable = np.isfinite(vectors).all(axis=1) & ~lists.is_null().to_numpy(zero_copy_only=False)
    return np.floor(np.where(usable[:, None], vectors, 0) * scale), usable


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each vector to each reference of length 1; a right angle for a zero vector."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ references.T / np.where(norms > 0, norms, 1), -1, 1))


def chosen_references(vectors: np.ndarray) -> np.ndarray:
    """Directions that lie far apart: each next one has the largest angle to those before it."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    chosen, nearest = [], np.full(len(units), -np.inf)
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(units[np.argmin(nearest)])
        nearest = np.maximum(nearest, units @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), vectors.shape[1])


class Tile:
    """Rows of a tile in windows of similar ones, with the range of angles and norms of each window."""

    def __init__(self, rows: pd.DataFrame, size: int):
        vectors, angle = _matrix(rows["vector"], "<f8", size), _matrix(rows["angles"], "<f4", None)
        nearest = angle.argmin(axis=1) if angle.size else np.zeros(len(rows), dtype=np.int64)
        order = np.lexsort((angle.min(axis=1) if angle.size else nearest, nearest, rows["label"]))
        self.ids, self.labels = rows["id"].to_numpy()[order], rows["label"].to_numpy()[order]
        self.vectors, angle = vectors[order], angle[order]
        self.starts = np.arange(0, len(rows), WINDOW)
        norms = np.linalg.norm(self.vectors, axis=1)
        low, high = np.minimum.reduceat, np.maximum.reduceat
        self.angles = low(angle, self.starts) - ANGLE_ERROR, high(angle, self.starts) + ANGLE_ERROR
        self.norms = low(norms, self.starts), high(norms, self.starts)
        self.window_labels = low(self.labels, self.starts), high(self.labels, self.starts)

    def bounds(self, anchors: np.ndarray, angle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each anchor with the rows of each window."""
        nearest, farthest = np.zeros((len(anchors), len(self.starts))), np.full((len(anchors), len(self.starts)), np.pi)
        for own, low, high in zip(angle.T[:, :, None], self.angles[0].T, self.angles[1].T):
            nearest = np.maximum(nearest, np.maximum(low - own, own - high) - ANGLE_ERROR)
            farthest = np.minimum(farthest, np.minimum(own + high, 2 * np.pi - own - low) + ANGLE_ERROR)
        norm = np.linalg.norm(anchors, axis=1)[:, None]
        if norm.max(initial=0) * self.norms[1].max(initial=0) >= EXACT:
            raise ValueError("components are too large for exact scores: use a smaller scale")
        least, most = np.cos(np.minimum(farthest, np.pi)), np.cos(nearest)
        error = BOUND_ERROR * norm * self.norms[1] + 1
        return (norm * np.where(least > 0, self.norms[0], self.norms[1]) * least - error,
                norm * np.where(most > 0, self.norms[1], self.norms[0]) * most + error)

    def score(self, scores: np.ndarray, anchors: np.ndarray, wanted: np.ndarray) -> None:
        """Fill in the scores of the wanted pairs of anchor and window."""
        for window in np.flatnonzero(wanted.any(axis=0)):
            rows, who = slice(self.starts[window], self.starts[window] + WINDOW), np.flatnonzero(wanted[:, window])
            scores[who, rows] = anchors[who] @ self.vectors[rows].T

    def best(self, scores: np.ndarray, count: int) -> np.ndarray:
        """Places of the best ``count`` finite scores, ties by the smaller id."""
        found = np.flatnonzero(scores > -np.inf)
        if len(found) > count:
            found = found[scores[found] >= np.partition(scores[found], -count)[-count]]
        return found[np.lexsort((self.ids[found], -scores[found]))[:count]]


def _matrix(packed: pd.Series, kind: str, width: int | None) -> np.ndarray:
    flat = np.frombuffer(b"".join(packed), dtype=kind).astype(np.float64)
    return flat.reshape(len(packed), width if width is not None else (len(flat) // len(packed) if len(packed) else 0))


def positives_in(tile: Tile, block: pd.DataFrame, vectors: np.ndarray, angle: np.ndarray, count: int) -> Iterator[tuple]:
    """(anchor, id, score) of the best rows with each anchor's own label."""
    labels, ids = block["label"].to_numpy(), block["anchor"].to_numpy()
    _, high = tile.bounds(vectors, angle)
    own = (tile.window_labels[0] <= labels[:, None]) & (labels[:, None] <= tile.window_labels[1])
    high = np.where(own, high, -np.inf)
    scores = np.full((len(ids), len(tile.ids)), -np.inf)
    other = (tile.labels != labels[:, None]) | (tile.ids == ids[:, None])
    # The most promising window of each anchor sets the mark that others have to reach.
    first = own & (high == high.max(axis=1, keepdims=True))
    tile.score(scores, vectors, first)
    scores[other] = -np.inf
    mark = np.partition(scores, -count, axis=1)[:, -count] if scores.shape[1] >= count else np.full(len(ids), -np.inf)
    tile.score(scores, vectors, own & ~first & (high >= mark[:, None]))
    scores[other] = -np.inf
    for i, anchor in enumerate(ids):
        for place in tile.best(scores[i], count):
            yield anchor, tile.ids[place], int(scores[i, place])


def negatives_in(tile: Tile, block: pd.DataFrame, vectors: np.ndarray, angle: np.ndarray, count: int,
                 least_percent: int) -> Iterator[tuple]:
    """(anchor, positive, positive score, id, score) of the best rows of other labels in each positive's range."""
    labels, ids = block["label"].to_numpy(), block["anchor"].to_numpy()
    low, high = tile.bounds(vectors, angle)
    positives = [np.asarray(p, dtype=np.float64) for p in block["positive_scores"]]
    lowest = np.array([p.min() for p in positives])[:, None] * least_percent / 100
    highest = np.array([p.max() for p in positives])[:, None]
    foreign = (tile.window_labels[0] != labels[:, None]) | (tile.window_labels[1] != labels[:, None])
    scores = np.full((len(ids), len(tile.ids)), -np.inf)
    tile.score(scores, vectors, foreign & (high >= lowest) & (low <= highest))
    scores[tile.labels == labels[:, None]] = -np.inf
    for i, (anchor, names) in enumerate(zip(ids, block["positive_ids"])):
        for name, positive in zip(names, positives[i]):
            fits = (100 * scores[i] >= least_percent * positive) & (scores[i] <= positive)
            for place in tile.best(np.where(fits, scores[i], -np.inf), count):
                yield anchor, name, int(positive), tile.ids[place], int(scores[i, place])


def _meet(rows: DataFrame, anchors: DataFrame, tiles: int, blocks: int, size: int, schema: str,
          find: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Bring each tile of rows together with each block of anchors and return what ``find`` yields."""
    names = [field.split()[0] for field in schema.split(", ")]
    part = lambda name, count: F.pmod(F.xxhash64(name), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def within(tile: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(tile) and len(block):
            # Rows with one id count once: the copy that sorts first.
            tile = Tile(tile.sort_values(["id", "label", "vector"]).drop_duplicates("id"), size)
            found = list(find(tile, block, _matrix(block["vector"], "<f8", size), _matrix(block["angles"], "<f4", None)))
        return pd.DataFrame(found, columns=names)

    return (rows.withColumn("tile", part("id", tiles)).withColumn("block", each(blocks)).groupBy("tile", "block")
            .cogroup(anchors.withColumn("block", part("anchor", blocks)).withColumn("tile", each(tiles)).groupBy("tile", "block"))
            .applyInPandas(within, schema))


def hard_negatives(vectors: DataFrame, is_anchor: str, count: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label at or just under its score.

    ``vectors`` has the columns id (a number), label (a number) and embedding; the SQL
    condition ``is_anchor`` on them names the anchors. A score is the inner product of
    vectors of ``floor(scale * x)``. Positives are an anchor's ``count`` best rows of its
    own label. Their negatives score at least ``least_percent`` of it. Ties go to the
    smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows with a null id or label, or with a vector that is null or not
    finite everywhere, take no part. Rows with one id count once. Shorter vectors
    count as ending in zeros. Without anchors or rows the result is empty.
    """
    given = vectors.where("id is not null and label is not null and embedding is not null").select("id", "label", "embedding")
    given = given.withColumns({"id": F.col("id").cast("long"), "label": F.col("label").cast("long")})
    size = given.agg(F.max(F.size("embedding"))).first()[0] or 0
    sample = given.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("embedding").toArrow()["embedding"]
    references = chosen_references(whole_numbers(sample, size, scale)[0])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, usable = whole_numbers(batch.column("embedding"), size, scale)
            angle = angles(whole, references).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([v.tobytes() for v in whole], pa.binary()),
                 pa.array([a.tobytes() for a in angle], pa.binary())], ["id", "label", "vector", "angles"]).filter(pa.array(usable))

    rows = cut_lineage(given.mapInArrow(prepare, "id long, label long, vector binary, angles binary"))
    least = F.min(F.struct("label", "vector", "angles")).alias("_row")
    anchors = cut_lineage(rows.where(is_anchor).groupBy(F.col("id").alias("anchor")).agg(least).select("anchor", "_row.*"))
    tiles, blocks = -(-rows.count() // TILE) or 1, -(-anchors.count() // BLOCK) or 1

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "other")
    positives = (_meet(rows, anchors, tiles, blocks, size, "anchor long, other long, score long",
                       lambda *given: positives_in(*given, count))
                 .withColumn("place", F.row_number().over(best)).where(F.col("place") <= count).groupBy("anchor")
                 .agg(F.collect_list("other").alias("positive_ids"), F.collect_list("score").alias("positive_scores")))
    near = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (_meet(rows, cut_lineage(anchors.join(positives, "anchor")), tiles, blocks, size,
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
                  lambda *given: negatives_in(*given, count, least_percent))
            .withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= count)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
