"""Fragments of DuckDB SQL for the ``*_SQL`` statements of the job modules:
the ID rule, the day of an ID and the four-class label, written once."""


def parse_id(c: str) -> str:
    """ID text -> BIGINT: trim code points 0-32 at both ends, then an optional
    sign and ASCII digits within the 64-bit range, else NULL."""
    t = f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END)"


def id_millis(pid: str) -> str:
    return f"(({pid} >> 22) + 1288834974657)"


def day_of(pid: str) -> str:
    """UTC day of a parsed ID."""
    return f"CAST(epoch_ms({id_millis(pid)}) AS DATE)"


def posted_at(pid: str) -> str:
    return f"(epoch_ms({id_millis(pid)}) AT TIME ZONE 'UTC')"


def usable(s: str) -> str:
    return f"(CASE WHEN {s} IS NOT NULL AND NOT isnan({s}) THEN CAST({s} AS DOUBLE) END)"


def label(s: str) -> str:
    return (
        f"(CASE WHEN {s} IS NULL OR isnan({s}) THEN NULL WHEN {s} < -0.5 THEN 0 "
        f"WHEN {s} <= 0 THEN 1 WHEN {s} <= 0.5 THEN 2 ELSE 3 END)"
    )


def unit_hash(purpose: str, key: str) -> str:
    return f"(CAST(('0x' || substr(md5('{purpose}:0:' || {key}), 1, 8)) AS UBIGINT) / 4294967296.0)"


# --- term buckets: MurmurHash3 x86_32 (seed 42) of a term's UTF-8 bytes ---------
# 32-bit products are taken in 128-bit integers modulo 2^32.
_M32 = "4294967296"


def _mul(a: str, b: str) -> str:
    return f"((({a})::HUGEINT * ({b})::HUGEINT) % {_M32})"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) % {_M32})"


def _byte(hx: str, i: str) -> str:
    return f"CAST(('0x' || substr({hx}, 2 * ({i}) + 1, 2)) AS INTEGER)::HUGEINT"


def _mix_k(k: str) -> str:
    return _mul(_rotl(_mul(k, "3432918353"), 15), "461845907")


def term_buckets_cte(terms: str, num_buckets: int = 10000) -> str:
    """CTEs ending in ``term_buckets(term, bucket)`` for the distinct terms of
    the relation ``terms`` (one column ``term``)."""
    word = f"{_byte('hx', 'i * 4')} + ({_byte('hx', 'i * 4 + 1')} << 8) + ({_byte('hx', 'i * 4 + 2')} << 16) + ({_byte('hx', 'i * 4 + 3')} << 24)"
    step = f"(({_rotl(f'xor(h, {_mix_k(f'({word})')})', 13)}) * 5 + 3864292196) % {_M32}"
    base = "(n // 4) * 4"
    tail = (
        f"(CASE WHEN n % 4 >= 1 THEN {_byte('hx', base)} ELSE 0 END"
        f" + CASE WHEN n % 4 >= 2 THEN {_byte('hx', f'{base} + 1')} << 8 ELSE 0 END"
        f" + CASE WHEN n % 4 = 3 THEN {_byte('hx', f'{base} + 2')} << 16 ELSE 0 END)"
    )
    return f"""
mm0 AS (SELECT DISTINCT term, hex(encode(term)) AS hx, octet_length(encode(term)) AS n FROM {terms}),
mm1 AS (SELECT term, hx, n, list_reduce(range(0, n // 4), lambda h, i: {step}, 42::HUGEINT) AS h FROM mm0),
mm2 AS (SELECT term, n, CASE WHEN n % 4 > 0 THEN xor(h, {_mix_k(tail)}) ELSE h END AS h FROM mm1),
mm3 AS (SELECT term, xor(h, n) AS h FROM mm2),
mm4 AS (SELECT term, xor(h, h >> 16) AS h FROM mm3),
mm5 AS (SELECT term, {_mul('h', '2246822507')} AS h FROM mm4),
mm6 AS (SELECT term, xor(h, h >> 13) AS h FROM mm5),
mm7 AS (SELECT term, {_mul('h', '3266489909')} AS h FROM mm6),
mm8 AS (SELECT term, xor(h, h >> 16) AS h FROM mm7),
term_buckets AS (
  SELECT term, CAST((((CASE WHEN h >= 2147483648 THEN h - {_M32} ELSE h END) % {num_buckets})
                     + {num_buckets}) % {num_buckets} AS INTEGER) AS bucket
  FROM mm8)"""
