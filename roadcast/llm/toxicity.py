"""Toxic documents by compression distance.

Two Zstandard dictionaries are made from labelled texts: one holds the common words of
ordinary texts, the other also what marks toxic ones.  A window of text that the second dictionary
compresses to fewer bytes than the first resembles toxic text.  A fast pass compares
windows of eight words; the words of windows that gain are compared one by one, and the
largest gain in a text, calibrated on the labelled texts, is its score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts to fit on, at most so many of each class.  Longer ones count as several texts.
TOXIC_TEXTS, ORDINARY_TEXTS = 1_500, 3_000
FITTED_CHARS = 50_000
WORD = re.compile(r"\w+")
SPACED = re.compile(r"\S{1,40}\s")
WINDOW = re.compile(r"(?:\S{1,40}\s*){1,8}")
#: A match can't begin in the last bytes of a window, so every window ends with these.
TAIL = b"        0123456789"
#: Single words are compared with this before them, so that a match at a word's beginning saves more than one inside it.
LEAD = b"\n\n\n"
#: A word's beginning marks toxic text if this share of toxic texts has it, so many times the share of ordinary ones.
LEAST_SHARE, LEAST_RATIO = 0.02, 20
PREFIXES = range(4, 11)
FAST = dict(window_log=17, chain_log=16, hash_log=16, search_log=1, min_match=5, target_length=1, strategy=zstandard.STRATEGY_DFAST)
CLOSE = dict(window_log=17, chain_log=16, hash_log=16, search_log=5, min_match=4, target_length=32, strategy=zstandard.STRATEGY_BTLAZY2)
MOST_GAIN = 16
REMEMBERED_WORDS = 100_000


def _compressor(dictionary: bytes, settings: dict):
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0, **settings
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters).compress


@dataclass
class ToxicityModel:
    """The two dictionaries and the score of each gain."""

    ordinary: bytes
    toxic: bytes
    scores: list[float] = field(default_factory=lambda: [0.0] * (MOST_GAIN + 1))

    def __post_init__(self):
        self._ready = None

    def __getstate__(self):
        return {**self.__dict__, "_ready": None}  # compressors stay in their process

    def gain(self, text: str) -> int:
        """Bytes that the toxic dictionary saves on the window where it saves most."""
        if self._ready is None:
            self._ready = [_compressor(d, s) for s in (FAST, CLOSE) for d in (self.ordinary, self.toxic)], {}
        (fast_ordinary, fast_toxic, close_ordinary, close_toxic), known = self._ready
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        most = 0
        for window in WINDOW.findall(text.lower()):
            data = f" {window} ".encode() + TAIL
            if len(fast_ordinary(data)) - len(fast_toxic(data)) < 2:
                continue
            for word in WORD.findall(window):
                gain = known.get(word)
                if gain is None:
                    data = LEAD + word.encode() + b" " + TAIL
                    gain = known[word] = len(close_ordinary(data)) - len(close_toxic(data))
                most = max(most, gain)
        return min(most, MOST_GAIN)

    def score(self, text: str | None) -> float:
        return self.scores[self.gain(text or "")]


def _beginnings(text: str) -> set[str]:
    return {w[:k] for w in set(WORD.findall(text.lower())) for k in PREFIXES if len(w) >= k}


def train_model(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Build both dictionaries from labelled texts and calibrate the gains on them.

    ``toxic_share`` is the share of toxic texts among those to score.  Without texts of
    both classes every score is ``toxic_share``, at most 0.49.
    """
    toxic, ordinary = sorted(set(toxic)), sorted(set(ordinary))
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", [min(toxic_share, 0.49)] * (MOST_GAIN + 1))
    in_toxic = Counter(b for t in toxic for b in _beginnings(t))
    least = max(3, LEAST_SHARE * len(toxic))
    in_toxic = {b: n for b, n in in_toxic.items() if n >= least}
    in_ordinary = Counter(b for t in ordinary for b in _beginnings(t) & in_toxic.keys())
    marks = {b for b, n in in_toxic.items() if n / len(toxic) > LEAST_RATIO * (in_ordinary[b] + 0.5) / len(ordinary)}
    marked = Counter(w for t in toxic for w in WORD.findall(t.lower()) if any(w[:k] in marks for k in PREFIXES))
    common = Counter(w for t in ordinary for w in SPACED.findall(t.lower()))
    base = " ".join(w for w, _ in common.most_common(6000)[::-1]).encode()[-48_000:]
    special = bytearray()
    for word, _ in marked.most_common(2000)[::-1]:
        for shift in range(3):  # the fast pass indexes every third byte of a dictionary
            special += b" " * (1 + (shift - len(special)) % 3) + word.encode() + b" "
        special += LEAD + word.encode() + b" "
    end = base[-256:]  # and not its last bytes
    model = ToxicityModel(base + end, base + bytes(special[-48_000:]) + end)

    toxic_gains, ordinary_gains = (Counter(map(model.gain, texts)) for texts in (toxic, ordinary))
    score = 0.0
    for gain in range(MOST_GAIN + 1):
        n_toxic = toxic_share * (toxic_gains[gain] + 0.01) / len(toxic)
        n_ordinary = (1 - toxic_share) * (ordinary_gains[gain] + 0.01) / len(ordinary)
        score = model.scores[gain] = max(score, n_toxic / max(n_toxic + n_ordinary, 1e-12))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS, ordinary_texts: int = ORDINARY_TEXTS) -> ToxicityModel:
    """Fit on at most ``toxic_texts`` and ``ordinary_texts`` labelled texts, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is no label).  Texts come from ``docs``.  Texts of
    over ``FITTED_CHARS`` characters are cut into pieces of that length, all with the text's label,
    and the sample is drawn from texts and pieces alike.  Equal texts count once.  Without
    labelled texts of both classes the model gives every text the same score, below 0.5.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    counts = dict(labels.groupBy("toxic").count().collect())
    by_hash = F.xxhash64("doc_id")
    chosen = labels.where("toxic = 1").orderBy(by_hash).limit(toxic_texts).unionByName(labels.where("toxic = 0").orderBy(by_hash).limit(ordinary_texts))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen.distinct()), "doc_id")
    begins = F.expr(f"explode(sequence(0, greatest(length(text) - 1, 0) div {FITTED_CHARS}))").alias("piece")
    pieces = texts.select("doc_id", "toxic", "text", begins).selectExpr("doc_id", "piece", "toxic", f"substring(text, int(piece) * {FITTED_CHARS} + 1, {FITTED_CHARS}) AS text")
    rows = [r for toxic, most in ((1, toxic_texts), (0, ordinary_texts)) for r in pieces.where(f"toxic = {toxic} AND text IS NOT NULL").orderBy(F.xxhash64("doc_id", "piece")).limit(most).select("toxic", "text").collect()]
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return train_model([r["text"] for r in rows if r["toxic"] == 1], [r["text"] for r in rows if r["toxic"] == 0], share)


def toxicity_score(text, model: ToxicityModel):
    """A column with the score, 0 to 1, of each whole text; null counts as empty."""
    shared = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.score, na_action=None).astype("float64")

    return score(text)
