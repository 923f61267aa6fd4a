"""Secrets in texts: fixed patterns, and a character network that judges every other candidate.

Candidates are long runs of credential characters that mix letters and digits, values of any kind that the
words before them introduce as a credential, and what the patterns leave of a run. A small convolutional
network in NumPy reads each one with its surroundings; of a long one it reads every part. It learns from labelled findings: what the patterns
find in the corpus, credentials made up in common formats, and harmless strings such as card
numbers, addresses, versions and file names. Its scores are calibrated on findings it has not seen, and the
threshold is the highest that still finds the wanted share of secrets there.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.storage import stored
from latentrec.llm.words import by_slices
from latentrec.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: A word for a credential, or a user name in an address, and the value that it introduces.
INTRODUCED = re.compile(
    r"""://[^\s:/@]*:(?=([^\s/@]+)@)"""
    r"""|(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|key|auth|bearer)"""
    r"""(?=(?:[^\n:=]{0,24}?(?:[:=]>?|\s(?:is|ist|est|es)\s)|\s)\s*["'`(<]*([^\s"'`()<>,;]{6}))""",
    re.ASCII | re.IGNORECASE,
)
#: Ends such a value, of which the expression above takes only the first characters.
VALUE_END = re.compile(r"""[\s"'`()<>,;]""", re.ASCII)
#: What a pattern leaves of a run is judged from this length on.
REST = 6
#: Beginnings, middles and ends of syllables, for words that look ordinary.
SYLLABLE = tuple(
    x.split(",")
    for x in ("b,c,d,f,g,h,j,k,l,m,n,p,r,s,t,v,w,y,z,,ch,th,st,tr,pl,sh,qu,cr", "a,e,i,o,u,ai,ea,io,ou", ",,,l,m,n,r,s,t,b,d,nt,ck,th,x")
)
KINDS = ("assign", "access", "hex", "likely")
#: Texts in which none of the expressions above can find anything are not searched further.
_WORTH_A_LOOK = (
    r"(?i:pass|pwd|secret|token|credential|key|auth|bearer)|://[^\s:/@]*:|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
    r"|[A-Za-z0-9+/_=-]{16}"
)
BEFORE, INSIDE, AFTER = 24, 40, 8
LENGTH = BEFORE + INSIDE + AFTER
#: So many parts of a long candidate are scored at a time.
PARTS = 1 << 16
FOUND = "array<struct<kind:int,start:int,end:int,context:string>>"
_ALPHABET = string.ascii_letters + string.digits + string.punctuation + " \n"
_CODES = np.full(256, len(_ALPHABET) + 1, np.uint8)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(1, len(_ALPHABET) + 1)


def _context(text: str, start: int, end: int) -> str:
    """A candidate and what surrounds it, at fixed places; longer than ``LENGTH`` if the candidate is long."""
    before, after = text[max(0, start - BEFORE) : start], text[end : end + AFTER]
    return before.rjust(BEFORE, "\0") + text[start:end].ljust(INSIDE, "\0") + after.ljust(AFTER, "\0")


def _candidates(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Start and end of everything outside the ``taken`` spans that may be a credential."""
    runs = [m.span() for m in CANDIDATE.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    reach = 0
    for m in INTRODUCED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 2:
            # Many words may introduce the rest of one value, whose end is looked for once.
            if start >= reach:
                stop = VALUE_END.search(text, end)
                reach = stop.start() if stop else len(text)
            end = reach
        runs.append((start, end))
    joined: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if joined and start < joined[-1][1]:
            start, end = joined[-1][0], max(end, joined.pop()[1])
        joined.append((start, end))
    taken, first, out = sorted(taken), 0, []
    for start, end in joined:
        while first < len(taken) and taken[first][1] <= start:
            first += 1
        place, k = start, first
        while k < len(taken) and taken[k][0] < end:
            if taken[k][0] - place >= REST:
                out.append((place, taken[k][0]))
            place, k = max(place, taken[k][1]), k + 1
        if place == start or end - place >= REST:
            out.append((place, end))
    return out


def find(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, context) of every pattern's match and every other candidate, in order."""
    found = [(0, m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(1, m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(2, m.start(), m.end()) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    found += [(3, *span) for span in _candidates(text, [(start, end) for _, start, end in found])]
    return [(kind, start, end, _context(text, start, end)) for kind, start, end in sorted(found, key=lambda x: (x[1], x[0]))]


def _find_all(texts: pa.Array) -> pa.Array:
    def each(part: pa.Array) -> pa.Array:
        worth = pc.fill_null(pc.match_substring_regex(part, _WORTH_A_LOOK), False).to_pylist()
        rows = [find(x.as_py()) if w else [] for x, w in zip(part, worth, strict=True)]
        names = ("kind", "start", "end", "context")
        return pa.array([[dict(zip(names, x, strict=True)) for x in row] for row in rows], _FOUND_TYPE)

    return by_slices(texts, each)


_FOUND_TYPE = pa.list_(
    pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("context", pa.string())])
)


def findings(text: str) -> Column:
    """Everything worth judging in a text column; none for null."""
    return F.arrow_udf(_find_all, FOUND)(text)


def _sliding_maximum(values: np.ndarray, width: int) -> np.ndarray:
    """Row ``i`` is the maximum of rows ``i`` to ``i + width - 1``."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.maximum(values[:-step], values[step:]), done + step
    return values


@dataclass
class CharacterNetwork:
    """Embedding and convolution in one table lookup, the maximum over all places, then a logistic unit."""

    filters: np.ndarray  # width x characters x filters
    weights: np.ndarray
    bias: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    @staticmethod
    def encode(contexts: list[str], length: int = LENGTH) -> np.ndarray:
        rows = [x.encode("latin-1", "replace").ljust(length, b"\0")[:length] for x in contexts]
        raw = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), length)
        return np.where(raw == 0, 0, _CODES[raw])

    def _pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = len(self.filters)
        places = LENGTH - width + 1
        out = sum(self.filters[k][codes[:, k : k + places]] for k in range(width))
        # Candidate and surroundings are pooled apart, so that the network can tell them from each other.
        parts = [out[:, : BEFORE - width + 1], out[:, BEFORE - width + 1 :]]
        at = np.stack([parts[0].argmax(1), parts[1].argmax(1) + BEFORE - width + 1], axis=1)
        return np.maximum(np.stack([x.max(1) for x in parts], axis=1), 0), at

    def _highest(self, context: str) -> float:
        """The highest raw score of all parts of a long context, each read with its own surroundings."""
        width, best = len(self.filters), -np.inf
        for first in range(0, len(context) - LENGTH + 1, PARTS):
            piece = context[first : first + PARTS + LENGTH - 1]
            codes = self.encode([piece], len(piece))[0]
            out = sum(self.filters[k][codes[k : len(codes) - width + 1 + k]] for k in range(width))
            before = _sliding_maximum(out, BEFORE - width + 1)[: len(piece) - LENGTH + 1]
            inside = _sliding_maximum(out[BEFORE - width + 1 :], LENGTH - BEFORE)
            pooled = np.maximum(np.concatenate([before, inside], axis=1), 0)
            best = max(best, float((pooled @ self.weights).max()) + self.bias)
        return best

    def raw(self, contexts: list[str]) -> np.ndarray:
        """One score for each context; the highest of its parts for a long one."""
        out = self._raw_parts([x[:LENGTH] for x in contexts])
        for k, context in enumerate(contexts):
            if len(context) > LENGTH:
                out[k] = self._highest(context)
        return out

    def _raw_parts(self, contexts: list[str]) -> np.ndarray:
        blocks = [contexts[k : k + 2000] for k in range(0, len(contexts), 2000)]
        pooled = [self._pooled(self.encode(block))[0].reshape(len(block), -1) for block in blocks]
        return np.concatenate([x @ self.weights + self.bias for x in pooled] or [np.zeros(0)])

    def scores(self, contexts: list[str]) -> np.ndarray:
        slope, shift = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self.raw(contexts) + shift, -30, 30)))

    @classmethod
    def fit(
        cls, contexts: list[str], labels: np.ndarray, recall: float = 0.98, filters: int = 16, width: int = 4,
        passes: int = 12, seed: int = 7,
    ) -> CharacterNetwork:
        """Learn from three quarters of the findings; calibrate and set the threshold on the rest."""
        draw = np.random.default_rng(seed)
        order = draw.permutation(len(contexts))
        learn, check = order[len(order) // 4 :], order[: len(order) // 4]
        codes = cls.encode(contexts)
        net = cls(draw.normal(0, 0.1, (width, len(_ALPHABET) + 2, filters)), draw.normal(0, 0.1, 2 * filters))
        # Steps are scaled by each weight's own gradients: most characters are rare, and theirs are small.
        seen = [np.full_like(net.filters, 1e-8), np.full_like(net.weights, 1e-8)]
        rate = 0.1
        for _ in range(passes):
            for part in np.array_split(draw.permutation(learn), max(1, len(learn) // 64)):
                pooled, at = net._pooled(codes[part])
                flat = pooled.reshape(len(part), -1)
                error = (1 / (1 + np.exp(-np.clip(flat @ net.weights + net.bias, -30, 30))) - labels[part]) / len(part)
                back = (error[:, None] * net.weights).reshape(pooled.shape) * (pooled > 0)
                change = error @ flat
                seen[1] += change**2
                net.weights -= rate * change / np.sqrt(seen[1])
                net.bias -= rate * error.sum()
                change = np.zeros_like(net.filters)
                number = np.broadcast_to(np.arange(filters), at.shape)
                for k in range(width):
                    char = codes[part][np.arange(len(part))[:, None, None], at + k]
                    np.add.at(change[k], (char, number), back)
                seen[0] += change**2
                net.filters -= rate * change / np.sqrt(seen[0])
        net.scale = logistic_scale(net.raw([contexts[k] for k in check]), labels[check])
        secrets = np.sort(net.scores([contexts[k] for k in check if labels[k]]))
        net.threshold = float(secrets[int((1 - recall) * len(secrets))]) if len(secrets) else 0.5
        return net


def logistic_scale(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn raw scores into probabilities, by Newton's method with a little smoothing."""
    x = np.stack([raw, np.ones(len(raw))], axis=1)
    w = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + 1e-2 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def made_up_findings(surroundings: list[str], count: int, seed: int = 11) -> tuple[list[str], np.ndarray]:
    """Invented credentials (label 1) and harmless strings (label 0) within real surroundings."""
    draw = np.random.default_rng(seed)
    letters = string.ascii_letters + string.digits

    def run(alphabet: str, low: int, high: int) -> str:
        return "".join(draw.choice(list(alphabet), int(draw.integers(low, high + 1))))

    secret = [
        lambda: "ghp_" + run(letters, 36, 36),
        lambda: "sk_live_" + run(letters, 24, 32),
        lambda: "xoxb-" + run(string.digits, 11, 12) + "-" + run(letters, 24, 24),
        lambda: run(letters + "+/", 40, 64) + "==",
        lambda: run(letters, 20, 48),
        lambda: run("abcdef" + string.digits, 18, 23),
    ]

    real = sorted({w for x in surroundings for w in re.findall(r"[^\W\d_]{3,}", x[:BEFORE])})

    def word() -> str:
        if real and draw.random() < 0.5:
            return real[int(draw.integers(len(real)))]
        return "".join("".join(draw.choice(part) for part in SYLLABLE) for _ in range(int(draw.integers(1, 5))))

    def words(sign: str, low: int, high: int) -> str:
        return sign.join(word() for _ in range(int(draw.integers(low, high + 1))))

    def one(makers: list[Callable[[], str]]) -> str:
        return makers[int(draw.integers(len(makers)))]()

    harmless = [
        lambda: words("-", 4, 4) + f"-{draw.integers(1, 2030)}",
        lambda: words("/", 4, 4) + f"/{draw.integers(1, 999)}",
        lambda: f"{word()}_{word()}_v{draw.integers(1, 20)}_{draw.integers(1, 20)}",
        lambda: f"20{draw.integers(10, 30)}-{draw.integers(10, 13)}-{draw.integers(10, 29)}T{word()}",
        lambda: "=" * 12 + word() + str(draw.integers(10, 99)) + "=" * 6,
        lambda: f"{word()}{word()}{word()}{draw.integers(1, 99)}",
        lambda: words("-", 8, 16) + f"-{draw.integers(1, 2030)}",
        lambda: words("/", 8, 16) + f"/{draw.integers(1, 999)}",
        lambda: words("_", 3, 12).upper() + f"={draw.integers(1, 99)}",
        lambda: words("_", 3, 12).upper() + "=" + words("-", 1, 3),
    ]
    # Names and paths that stand in one run with the value, and words that introduce it.
    leading = [
        lambda: words("_", 2, 7).upper() + "=",
        lambda: words("/", 2, 7) + "/",
        lambda: run("abcdef" + string.digits, 24, 24) + "/",
    ]
    introducing = ["password is ", "DB_PASS=", "pwd: ", "credential: ", "Bearer ", "key = ", "://" + word() + ":"]
    short = [lambda: run(letters, 8, 15), lambda: run(string.ascii_letters, 12, 40)]
    plain = [word, lambda: word().capitalize(), lambda: words("-", 2, 3), lambda: word() + "."]
    contexts, labels = [], np.arange(count) % 2
    for label in labels:
        kind, lead = draw.random(), ""
        around = surroundings[int(draw.integers(len(surroundings)))] if surroundings else ""
        before = around[:BEFORE].strip("\0") or " "
        if kind < 0.3:
            before += introducing[int(draw.integers(len(introducing)))]
            value = one(short if label else plain)
        else:
            lead = one(leading) if kind < 0.5 else ""
            value = one(secret if label else harmless)
        text, start = f"{before}{lead}{value} {around[-AFTER:]}", len(before)
        end = start + len(lead + value)
        # Of a long run, the part that holds the secret, or any part of a harmless one.
        last = max(start, end - INSIDE)
        part = min(start + len(lead), last) if label else int(draw.integers(start, last + 1))
        contexts.append(_context(text, part, end)[:LENGTH])
    return contexts, labels


def trained_network(found: DataFrame, limit: int = 2000) -> CharacterNetwork:
    """A network trained on at most ``limit`` findings of the patterns and twice as many made-up ones.

    ``found`` has the column ``found``. The sample is the findings with the smallest hashes.
    """
    each = found.select(F.explode("found").alias("x")).where("x.kind < 3").select(F.substring("x.context", 1, LENGTH).alias("context")).distinct()
    known = [row["context"] for row in each.orderBy(F.xxhash64("context"), "context").limit(limit).collect()]
    contexts, labels = made_up_findings(known, 2 * limit)
    return CharacterNetwork.fit(known + contexts, np.concatenate([np.ones(len(known)), labels]))


def _judge(found: pa.Array, network: CharacterNetwork) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) of all findings but the candidates that score under the threshold."""
    rows = found.to_pylist()
    scores = iter(network.scores([x["context"] for row in rows for x in row or () if x["kind"] == 3]) >= network.threshold)
    return [[(x["kind"], x["start"], x["end"]) for x in row or () if x["kind"] < 3 or next(scores)] for row in rows]


def secret_spans(found: DataFrame) -> DataFrame:
    """Adds ``secrets``: an array of kind, start and end (code points, end exclusive), by start and kind."""
    network = found.sparkSession.sparkContext.broadcast(trained_network(found))

    def judged(column: pa.Array) -> pa.Array:
        kept = _judge(column, network.value)
        named = [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in row] for row in kept]
        return pa.array(named, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return found.withColumn("secrets", F.arrow_udf(judged, "array<struct<kind:string,start:int,end:int>>")("found"))


def mask_secrets(docs: DataFrame, mask: str = "[removed]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``, with the columns they came with.

    A column n_chars follows the new text. Null and empty texts stay as they are.
    """
    found = stored(docs.select(findings("text").alias("found")), "secret-findings")
    network = docs.sparkSession.sparkContext.broadcast(trained_network(found))

    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), _judge(_find_all(texts), network.value), strict=True):
            if spans:
                parts, done = [], 0
                for _, start, end in spans:
                    if start >= done:
                        parts += [text[done:start], mask]
                    done = max(done, end)
                text = "".join([*parts, text[done:]])
            out.append(text)
        return pa.array(out, pa.string())

    clean = docs.withColumn("text", F.arrow_udf(masked, "string")("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    spans = secret_spans(stored(docs.select("doc_id", findings("text").alias("found")), "secret-findings"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("secrets", lambda x: x["kind"] != KINDS[3])
    return spans.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
        count(KINDS[3]),
    )
