"""Secrets in texts: known forms, and strings that compression can't explain.

Three known forms are always reported: assignments to names such as ``password``
or ``token``, access keys that begin with ``AKIA``, and long lower-case hex strings.

Other secrets are found by *novelty*. Strings that follow a sensitive word are
compressed with Zstandard primed with a dictionary of identifiers and the text
around them. A name or a path costs few additional bytes there; a generated key costs
about the entropy of its alphabet, and is reported. Other copies of a string don't count
as its surroundings, so a key that stands in two places is found in both. Strings that
read like names have to cost more, as new names aren't in the dictionary. The blocks in
which private keys are exchanged are measured in the same way, each as a whole.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

SENSITIVE = ("password", "passwd", "passphrase", "secret", "token", "api_key", "apikey", "credential", "bearer", "authorization", "private_key", "access_key", "client_key", "signature")
SENSITIVE_WORD = re.compile("|".join(SENSITIVE), re.IGNORECASE | re.ASCII)
#: A string that may be a key; it can follow "=", which belongs to it only as padding.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: Characters between a sensitive word and a candidate, at most.
REACH = 40
#: What may lie between the two where the candidate is on a later line.
NEXT_LINE = re.compile(r"""[^\n]*[:=][\s"'`|>(\[{\\-]*""")
#: A private key in text form: its first line, header fields, encoded bytes and last line.
KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----\s*(?:[A-Za-z-]{1,40}:[^\n]*\s+)*"
    r"([A-Za-z0-9+/=\s\\]+)(?:-----END [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----)?"
)
#: Names and words that are common next to credentials and no secret themselves.
IDENTIFIERS = (
    "access_token refresh_token client_secret client_id api_key private_key public_key password username "
    "authorization_endpoint token_endpoint credentials configuration environment production development "
    "example changeme placeholder your_token_here getElementById addEventListener application/json "
    "Content-Type Authorization Bearer Basic https://www.example.com/ localhost 0123456789 abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000000000000000 xxxxxxxxxxxxxxxxxxxx import from return self.config settings"
)


class NoveltyMeter:
    """Bytes that a string adds to its surroundings when both are compressed."""

    def __init__(self, identifiers: str = IDENTIFIERS, around: int = 256):
        words = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False)
        self.around = around

    def added_bytes(self, text: str, start: int, end: int) -> int:
        value, reach = text[start:end], self.around + end - start
        # Copies of the value are left out, also those that the edge of the surroundings cuts.
        before = text[max(0, start - reach) : start].replace(value, "")[-self.around :]
        after = text[end : end + reach].replace(value, "")[: self.around]
        known, value = (before + after).encode("utf-8", "replace"), value.encode("utf-8", "replace")
        return len(self.compressor.compress(known + b"\n" + value)) - len(self.compressor.compress(known + b"\n"))


def random_bytes(value: str) -> float:
    """Bytes of information in a random string over the alphabet of ``value``."""
    value = value.rstrip("=")
    plain = re.sub("[+/_-]", "", value)
    if re.fullmatch("[0-9a-f]*|[0-9A-F]*", plain):
        size = 16
    else:
        size = sum(n for n, part in ((10, "[0-9]"), (26, "[a-z]"), (26, "[A-Z]")) if re.search(part, plain))
    return len(value) * math.log2(size + 2 * (plain != value)) / 8


def reads_like_name(value: str) -> bool:
    """Whether the letters can be spoken and digits stand in two places at most."""
    letters = re.sub("[^A-Za-z]", "", value)
    vowels = len(re.findall("[aeiouy]", letters, re.IGNORECASE))
    return len(re.findall("[0-9]+", value)) <= 2 and vowels >= 0.3 * len(letters) and not re.search("[b-df-hj-np-tv-xz]{5}", value, re.IGNORECASE)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the known forms, without overlaps inside a kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def key_blocks(text: str, meter: NoveltyMeter, min_novelty: float) -> list[tuple[int, int, int]]:
    """Private-key blocks whose bytes are as new as random ones; placeholders are not."""
    found = []
    for match in KEY_BLOCK.finditer(text) if "PRIVATE KEY" in text else ():
        value = re.sub(r"\s|\\[nr]", "", match[1])
        if len(value) >= 16 and meter.added_bytes(value, 0, len(value)) >= min_novelty * random_bytes(value):
            found.append((match.start(), 3, match.end()))
    return found


def novel_secrets(text: str, known: list[tuple[int, int, int]], meter: NoveltyMeter, min_novelty: float) -> list[tuple[int, int, int]]:
    """Strings after a sensitive word that add at least ``min_novelty`` of what random ones hold.

    Strings that read like names have to add as many bytes per character. Private-key
    blocks need no such word.
    """
    blocks = key_blocks(text, meter, min_novelty)
    known = sorted(known + blocks)
    words = [m.end() for m in SENSITIVE_WORD.finditer(text)]
    if not words:
        return blocks
    found, word, following = blocks, 0, 0
    for match in CANDIDATE.finditer(text, words[0]):
        start, end = match.span()
        while word + 1 < len(words) and words[word + 1] <= start:
            word += 1
        if start - words[word] > REACH or ("\n" in text[words[word] : start] and not NEXT_LINE.fullmatch(text, words[word], start)):
            continue
        while following < len(known) and known[following][2] <= start:
            following += 1
        overlaps = any(k[0] < end and start < k[2] for k in known[max(0, following - 2) : following + 3])
        value = match[0]
        mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
        if not mixed or overlaps:
            continue
        full = len(value) if reads_like_name(value) else random_bytes(value)
        if meter.added_bytes(text, start, end) >= min_novelty * full:
            found.append((start, 3, end))
    return found


def secret_spans(docs: DataFrame, min_novelty: float = 0.8) -> DataFrame:
    """Per document: how many secrets of each known form, and where all secrets lie.

    Columns: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (digest of the known forms' spans) and ``spans`` (all), both from
    ``kind:start:end`` entries in characters, end exclusive, joined by commas.
    Null texts count as empty and have no spans. Repeated rows come back as often as
    they occur, a null id stays null, an empty table gives an empty result, and other
    columns are ignored.
    """

    def written(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        meter = NoveltyMeter()
        for texts in batches:
            rows = []
            for text in texts:
                known = known_secrets(text or "")
                kinds = [kind for _, kind, _ in known]
                novel = novel_secrets(text or "", known, meter, min_novelty)
                digest = hashlib.sha256(written(known).encode()).hexdigest()
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), digest, written(sorted(known + novel))))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), scan(F.col("text")).alias("found")).select("doc_id", "found.*")
