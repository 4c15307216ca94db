"""Secrets in texts: known forms, and strings too random to be words.

Everything runs as SQL functions. Known forms are regular expressions. For the
rest, long runs of key characters that mix letters and digits are candidates; a
window slides over each and the Shannon entropy of the characters in it is kept up
to date from their counts as one character leaves and one enters. A candidate
whose best window reaches the limit of its character class is a secret, unless an
allow-list rule covers it. Where known forms cover a part of a candidate, the parts
left over are candidates of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms in listing order: name, pattern, group whose length is tested, least length.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
SHORTEST = 16
#: Long candidates are searched in pieces of this length, each with the start of the next.
PIECE = 256
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"
#: Least entropy of a window by its length, in bits per character: digits and a-f, one letter case with digits, all others.
#: Candidates too short for the long window get the short one; 99 % of random strings of 16 characters reach its limits.
ENTROPY = {24: {"hex": 3.0, "single_case": 3.5, "mixed": 3.9}, SHORTEST: {"hex": 2.65, "single_case": 3.12, "mixed": 3.32}}
#: A word, also in camel case or with a number at its end, or a number. Loops are possessive, as others
#: recurse for each word and overflow the stack on long candidates.
_WORD = r"(?:[A-Z]?[a-z]{2,}+(?:[A-Z][a-z]++)*+[0-9]{0,8}+|[A-Z]{2,}+|[A-Za-z]|[0-9]++)(?=[-_=+/]|$)"
#: Random-looking strings that are no secrets: ids in 8-4-4-4-12 form, placeholders, alphabets, paths and other words joined by marks.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|(?i:example|sample|dummy|placeholder|changeme|redacted|your[_-])"
    r"|(?i:abcdefgh|0123456|1234567)"
    rf"|^[-_=+/]*+{_WORD}(?:[-_=+/]++{_WORD})*+[-_=+/]*+$"
    r"|^(?:[A-Za-z]++|[0-9]++)(?:[-_=+/]++(?:[A-Za-z]++|[0-9]++))++$"
)


def _found(pattern: str, group: int, least: int, kind: int) -> str:
    """Spans (start, kind, end) of a pattern's matches, in code points. Positions
    add up the lengths of the matches and of the texts between them."""
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return f"""
      if(text rlike '{quoted}',
        aggregate(
          arrays_zip(split(text, '{quoted}', -1), regexp_extract_all(text, '{quoted}', 0),
                     regexp_extract_all(text, '{quoted}', {group})),
          named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,kind:int,end:int>>)),
          (s, x) -> named_struct(
            'at', s.at + length(x.`0`) + coalesce(length(x.`1`), 0),
            'spans', if(length(x.`2`) >= {least},
              array_append(s.spans, named_struct('start', s.at + length(x.`0`), 'kind', {kind}, 'end', s.at + length(x.`0`) + length(x.`1`))),
              s.spans)),
          s -> s.spans),
        cast(array() as array<struct<start:int,kind:int,end:int>>))"""


def _peak_entropy(s: str, window: int) -> str:
    """Largest entropy of any `window` characters of `s`. `part` is the sum of c * log2(c) over
    the counts c in the window, so the entropy is log2(window) - part / window."""
    terms = "array(" + ", ".join(f"{c * math.log2(c) if c else 0.0!r}D" for c in range(window + 2)) + ")"
    code = lambda at: f"ascii(substr({s}, {at}, 1))"
    return f"""
      aggregate(
        sequence(1, length({s})),
        named_struct('counts', array_repeat(0, 128), 'part', 0D, 'least', 1000D),
        (w, i) -> transform(array(named_struct(
            'enters', {code('i')} + 1,
            'leaves', if(i > {window}, {code(f'i - {window}')} + 1, 0))), m ->
          transform(array(if(m.leaves > 0,
              named_struct(
                'counts', transform(w.counts, (c, k) -> if(k + 1 = m.leaves, c - 1, c)),
                'part', w.part - {terms}[w.counts[m.leaves - 1]] + {terms}[w.counts[m.leaves - 1] - 1]),
              named_struct('counts', w.counts, 'part', w.part))), v ->
            transform(array(v.part - {terms}[v.counts[m.enters - 1]] + {terms}[v.counts[m.enters - 1] + 1]), part ->
              named_struct(
                'counts', transform(v.counts, (c, k) -> if(k + 1 = m.enters, c + 1, c)),
                'part', part,
                'least', if(i >= {window}, least(w.least, part), w.least)))[0])[0])[0],
        w -> {math.log2(window)!r}D - w.least / {window})"""


def _reaches(s: str, window: int, limit: str) -> str:
    """Whether any window of `s` reaches the limit. Pieces overlap by a window less one
    character, so each window lies whole in one of them and time grows with the length."""
    pieces = f"regexp_extract_all({s}, '.{{1,{PIECE}}}', 0)"
    overlapping = f"transform(array({pieces}), p -> transform(p, (x, k) -> concat(x, coalesce(left(get(p, k + 1), {window - 1}), ''))))[0]"
    # entropy is at most the logarithm of the number of different characters
    possible = f"log2(size(array_distinct(split(piece, '')))) + 1e-9 >= {limit}"
    return f"exists({overlapping}, piece -> {possible} and {_peak_entropy('piece', window)} >= {limit})"


def _random(s: str) -> str:
    """Whether a candidate is a random string by its class's limit."""
    allowed = ALLOWED.replace("\\", "\\\\")
    reached = []
    for window, limits in ENTROPY.items():
        limit = f"""case when {s} rlike '^([0-9a-f]+|[0-9A-F]+)$' then {limits['hex']}D
          when {s} rlike '^([^A-Z]+|[^a-z]+)$' then {limits['single_case']}D else {limits['mixed']}D end"""
        reached.append(f"when length({s}) >= {window} then {_reaches(s, window, limit)}")
    return f"if({s} rlike '[0-9]' and {s} rlike '[A-Za-z]' and not {s} rlike '{allowed}', case {' '.join(reached)} else false end, false)"


def _free_parts() -> str:
    """Parts of the candidates in `runs` that no span of `known` covers."""
    part = lambda start, end: f"named_struct('start', {start}, 'kind', {len(KINDS)}, 'end', {end})"
    return f"""
      flatten(transform(runs, r -> aggregate(
        array_sort(filter(known, k -> k.start < r.end and r.start < k.end)),
        named_struct('at', r.start, 'free', cast(array() as array<struct<start:int,kind:int,end:int>>)),
        (s, k) -> named_struct(
          'at', greatest(s.at, k.end),
          'free', if(k.start > s.at, array_append(s.free, {part('s.at', 'k.start')}), s.free)),
        s -> if(s.at < r.end, array_append(s.free, {part('s.at', 'r.end')}), s.free))))"""


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every whole text.

    Returns per row of `docs`: row (all its columns), text (a null one is empty)
    and secrets: an array of (start, kind, end, name) sorted by start, then kind;
    positions count code points from 0, end exclusive. Names are assign, access, hex
    and, for strings found by their entropy, random. Empty texts have no secrets;
    repeated rows are kept."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    known = F.concat(*(F.expr(_found(pattern, group, least, k)) for k, (_, pattern, group, least) in enumerate(KINDS)))
    rows = rows.select("row", "text", known.alias("known"), F.expr(_found(CANDIDATE, 0, SHORTEST, len(KINDS))).alias("runs"))
    extra = F.expr(f"filter({_free_parts()}, p -> p.end - p.start >= {SHORTEST} and {_random('substr(text, p.start + 1, p.end - p.start)')})")
    names = F.array(*(F.lit(name) for name, *_ in KINDS), F.lit("random"))
    spans = F.array_sort(F.concat("known", extra))
    named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), names[s["kind"]].alias("name")))
    return rows.select("row", "text", named.alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts of the known forms per document, a digest of their spans, and all
    spans as `name:start:end` text."""
    known = F.filter("secrets", lambda s: s["kind"] < len(KINDS))
    counts = [F.expr(f"size(filter(secrets, s -> s.kind = {k}))").cast("long").alias(f"n_{name}") for k, (name, *_) in enumerate(KINDS)]
    return found.select("row.doc_id", *counts, F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def redact(text: str = "text", secrets: str = "secrets", mark: str = "[secret]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by `mark`."""
    return F.expr(f"""
      aggregate({secrets}, named_struct('at', 0, 'out', ''),
        (s, x) -> if(x.start >= s.at,
          named_struct('at', x.end, 'out', concat(s.out, substr({text}, s.at + 1, x.start - s.at), '{mark}')),
          named_struct('at', greatest(s.at, x.end), 'out', s.out)),
        s -> concat(s.out, substr({text}, s.at + 1)))""")
