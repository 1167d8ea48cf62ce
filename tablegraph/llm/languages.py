"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors over hashed letter trigrams. The vectors of each
language's sample are grouped into a few clusters; a text takes the language of
the centroid with the highest cosine, and is rejected when even that centroid
is farther than its own sample ever was. Short texts lie farther from every
centroid, so their limits are learnt from pieces of the sample as short as they.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIM = 4096
#: Lower-cased ASCII letters and all bytes of other characters stay; the rest is blank.
LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


#: Trigrams of the pieces that teach the limits of short texts.
LENGTHS = (4, 8, 16, 32, 64, 128, 192)
#: Up to so many pieces of each length come from one text, and this share of them may lie below the limit.
PIECES, MISSED = 4, 0.002


def letters(text: str | None) -> bytes:
    """The text's letters in lower case, one blank between words and around them."""
    raw = (text or "").lower().encode("utf-8", "replace").translate(LETTERS_ONLY)
    return b" " + b" ".join(raw.split()) + b" "


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of hashed byte trigrams over the whole text, blanks between words."""
    return count_trigrams(letters(text))


def count_trigrams(raw: bytes) -> np.ndarray:
    codes = np.frombuffer(raw, dtype=np.uint8)
    counts = np.zeros(DIM, dtype=np.float32)
    for at in range(0, len(codes) - 2, 1 << 18):
        part = codes[at : at + (1 << 18) + 2].astype(np.uint32)
        mixed = (part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA6B + part[2:] * 0xC2B2AE35) >> 20
        counts += np.bincount(mixed, minlength=DIM)
    return counts


@dataclass
class LanguageModel:
    """Centroids (unit rows), their languages, IDF weights and least cosines.

    ``short`` has each centroid's least cosines for texts of ``LENGTHS`` trigrams.
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray
    short: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)

    def limit(self, centroid: int, trigrams: float, min_letters: int) -> float:
        """The least cosine at which a text of so many trigrams is accepted."""
        if trigrams >= min_letters:
            return float(self.least[centroid])
        return float(np.interp(np.log(max(trigrams, 1)), np.log((1, *LENGTHS)), (0, *self.short[centroid])))

    def short_limits(self, starts: list[bytes]) -> list[float]:
        """Least cosines for each of ``LENGTHS``, from pieces of texts of one language."""
        out = [0.0]
        for n in LENGTHS:
            cut = (s[k * LENGTHS[-1] :][: n + 2] for s in starts for k in range(PIECES))
            whole = [c for c in cut if len(c) == n + 2]
            near = [self.nearest(np.array([count_trigrams(c) for c in whole[k : k + 200]]))[1] for k in range(0, len(whole), 200)]
            out.append(float(np.quantile(np.concatenate(near), MISSED)) if near else out[-1])
        return out[1:]


def _clusters(x: np.ndarray, k: int) -> np.ndarray:
    """Unit centroids of at most ``k`` clusters; each start is the farthest row."""
    centres = x[:1]
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[(x @ centres.T).max(axis=1).argmin()]])
    before = None
    while True:
        own = (x @ centres.T).argmax(axis=1)
        if before is not None and (own == before).all():
            return centres
        sums = np.array([x[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        moved = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        if before is not None and (x * moved[own]).sum() <= (x * centres[own]).sum() + 1e-4:
            return centres
        before, centres = own, moved


def fit_languages(labelled: DataFrame, sample_size: int = 1600, clusters: int = 3, slack: float = 0.5,
                  min_letters: int = 200, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Learns from about ``sample_size`` labelled rows, evenly by language.

    Rows are drawn by a hash of their id, so a rerun draws the same ones. Only
    their trigram counts and first letters come to the driver. Texts with fewer than
    ``min_letters`` trigrams teach nothing, unless a language has no others.
    A text is rejected below ``slack`` times the lowest cosine of the sample, a
    shorter one below nearly all pieces of the sample that are as short. Without
    labelled text the model knows no language.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count")).limit(sample_size).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIM), np.float32), np.ones(DIM, np.float32), np.zeros(0), np.zeros((0, len(LENGTHS))))
    each = max(1, sample_size // len(sizes))
    share = F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, 1.3 * each / n + 8 / n))))
    drawn = F.pmod(F.xxhash64("id", F.lit(17)), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    @F.pandas_udf("counts binary, start binary")
    def counted(text: pd.Series) -> pd.DataFrame:
        raw = [letters(t) for t in text]
        return pd.DataFrame({"counts": [count_trigrams(r).tobytes() for r in raw],
                             "start": [r[: PIECES * LENGTHS[-1] + 2] for r in raw]})

    got = rows.where(drawn).select("id", "lang", counted("text").alias("taught")).select("id", "lang", "taught.*").limit(4 * sample_size).toPandas()
    got = got.sort_values(["lang", "id"]).reset_index(drop=True)
    counts = np.array([np.frombuffer(c, dtype=np.float32) for c in got["counts"]]).reshape(-1, DIM)
    got = got.drop(columns="counts")
    long_enough = counts.sum(axis=1) >= min_letters
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel([], np.zeros((0, DIM), np.float32), idf, np.zeros(0), np.zeros((0, len(LENGTHS))))
    x, langs, centres, least = model.vectors(counts), [], [], []
    for lang in sorted(got["lang"].unique()):
        of = (got["lang"] == lang).to_numpy()
        own = x[of & long_enough] if (of & long_enough).any() else x[of]
        c = _clusters(own, clusters)
        langs += [lang] * len(c)
        centres.append(c)
        least += [slack * float((own @ c.T).max(axis=1).min())] * len(c)
    model = LanguageModel(langs, np.vstack(centres), idf, np.array(least), model.short)
    limits = {lang: model.short_limits(list(of)) for lang, of in got.groupby("lang")["start"]}
    model.short = np.array([limits[lang] for lang in langs])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, min_letters: int = 200,
                       text_col: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: lang, score and accepted.

    A null text or one without a letter is ``und`` with score 0 and is not
    accepted, and so is every text if the model knows no language. Any other text gets the nearest centroid's language and its
    cosine as score. It is rejected if it is too far from that centroid for a
    text of its length; from ``min_letters`` trigrams on, length makes no
    difference. Rows and other columns stay as they are.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predicted(text: pd.Series) -> pd.DataFrame:
        out = []
        if not model.languages:
            return pd.DataFrame({"lang": ["und"] * len(text), "score": 0.0, "accepted": False})
        for at in range(0, len(text), 256):
            part = text.iloc[at : at + 256]
            counts = np.array([trigram_counts(t) for t in part])
            best, score = model.nearest(counts)
            for t, b, s, n in zip(part, best, score, counts.sum(axis=1)):
                known = any(map(str.isalpha, t or ""))
                out.append((model.languages[b], float(s), bool(s >= model.limit(b, n, min_letters)))
                           if known else ("und", 0.0, False))
        return pd.DataFrame(out, columns=["lang", "score", "accepted"])

    return docs.withColumn(into, predicted(text_col))


def in_training_fold(id_col: str = "doc_id"):
    """Two thirds of the ids, by CRC-32 of the id's text; the rest is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 != 1, F.lit(True))
