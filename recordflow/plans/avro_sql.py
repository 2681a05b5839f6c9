"""Reference SQL (DuckDB dialect) that decodes framed Avro topics, for checking the jobs.

``decoded_topic_sql`` gives a ``WITH`` prefix ending in a view ``decoded``:
one row per non-tombstone position of a topic with ``status`` and the reader
fields, computed by a recursive walk over the writer schema's fields.  It is
written independently of the Spark decoder so the two cannot share a mistake.
"""

from __future__ import annotations

_DECODE_SQL = """
reg{s} AS (
  SELECT schema_id,
         CAST(json_extract_string(schema_json, '$.fields[*].name') AS VARCHAR[]) AS fnames,
         CAST(json_extract_string(schema_json, '$.fields[*].type') AS VARCHAR[]) AS ftypes
  FROM avro_schemas WHERE subject = '{subject}'
),
pos{s} AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
  FROM {table} WHERE value IS NOT NULL
),
framed{s} AS (
  SELECT *, hex(value) AS h, octet_length(value) AS n,
         CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
              THEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) END AS uid
  FROM pos{s}
),
hdr{s} AS (
  SELECT *, CASE WHEN uid >= 2147483648 THEN uid - 4294967296 ELSE uid END AS sid FROM framed{s}
),
walk{s} AS (
  SELECT h."partition", h."offset", h.h, h.n, r.fnames, r.ftypes,
         0 AS i, 5 AS p, CAST([] AS VARCHAR[]) AS vals, false AS bad
  FROM hdr{s} h JOIN reg{s} r ON h.sid = r.schema_id
  UNION ALL
  SELECT "partition", "offset", h, n, fnames, ftypes, i + 1,
         CASE WHEN ftypes[i + 1] = 'boolean' THEN p + 1
              WHEN ftypes[i + 1] = 'string' THEN p + nb + zz
              ELSE p + nb END,
         list_append(vals, CASE
              WHEN ftypes[i + 1] = 'boolean' THEN CAST(b0 = 1 AS VARCHAR)
              WHEN ftypes[i + 1] = 'string' AND NOT str_bad THEN decode(unhex(substr(h, 2 * (p + nb) + 1, 2 * zz)))
              WHEN ftypes[i + 1] IN ('int', 'long') THEN CAST(zz AS VARCHAR) END),
         CASE WHEN ftypes[i + 1] = 'boolean' THEN b0 IS NULL OR b0 NOT IN (0, 1)
              WHEN ftypes[i + 1] = 'string' THEN str_bad
              WHEN ftypes[i + 1] = 'int' THEN nb IS NULL OR raw >= 4294967296
              ELSE nb IS NULL END
  FROM (
    SELECT *, nb IS NULL OR zz < 0 OR p + nb + zz > n AS str_bad
    FROM (
      SELECT *, CASE WHEN raw % 2 = 0 THEN raw // 2 ELSE -(raw // 2) - 1 END AS zz
      FROM (
        SELECT *,
               CASE WHEN nb IS NULL THEN NULL ELSE
                 (b0 & 127)
                 + CASE WHEN nb > 1 THEN (b1 & 127) * 128 ELSE 0 END
                 + CASE WHEN nb > 2 THEN (b2 & 127) * 16384 ELSE 0 END
                 + CASE WHEN nb > 3 THEN (b3 & 127) * 2097152 ELSE 0 END
                 + CASE WHEN nb > 4 THEN (b4 & 127) * 268435456 ELSE 0 END END AS raw
        FROM (
          SELECT *,
                 CASE WHEN b0 < 128 THEN 1 WHEN b1 < 128 THEN 2 WHEN b2 < 128 THEN 3
                      WHEN b3 < 128 THEN 4 WHEN b4 < 128 THEN 5 END AS nb
          FROM (
            SELECT *,
                   CASE WHEN p < n THEN CAST(('0x' || substr(h, 2 * p + 1, 2)) AS BIGINT) END AS b0,
                   CASE WHEN p + 1 < n THEN CAST(('0x' || substr(h, 2 * p + 3, 2)) AS BIGINT) END AS b1,
                   CASE WHEN p + 2 < n THEN CAST(('0x' || substr(h, 2 * p + 5, 2)) AS BIGINT) END AS b2,
                   CASE WHEN p + 3 < n THEN CAST(('0x' || substr(h, 2 * p + 7, 2)) AS BIGINT) END AS b3,
                   CASE WHEN p + 4 < n THEN CAST(('0x' || substr(h, 2 * p + 9, 2)) AS BIGINT) END AS b4
            FROM walk{s}
            WHERE NOT bad AND i < len(ftypes)
          )
        )
      )
    )
  )
),
walked{s} AS (
  SELECT "partition", "offset", fnames,
         arg_max(vals, i) AS vals, bool_or(bad) AS bad, arg_max(p, i) AS p_end, max(n) AS n
  FROM walk{s} GROUP BY ALL
),
decoded{s} AS (
  SELECT d.topic, d."partition", d."offset", d."timestamp", d.key, d.value,
         CASE WHEN d.sid IS NULL THEN NULL ELSE CAST(d.sid AS INTEGER) END AS schema_id,
         CASE WHEN d.sid IS NULL THEN 'bad_magic'
              WHEN w."offset" IS NULL THEN 'unknown_schema'
              WHEN w.bad OR w.p_end <> w.n THEN 'bad_body'
              WHEN {missing} THEN 'missing_field'
              ELSE 'ok' END AS status,
{fields}
  FROM hdr{s} d LEFT JOIN walked{s} w ON d."partition" = w."partition" AND d."offset" = w."offset"
)
"""


def decoded_topic_sql(table: str, subject: str, reader_fields: list[tuple[str, str]], suffix: str = "") -> str:
    """``WITH RECURSIVE`` prefix defining ``decoded<suffix>`` for ``table`` under ``subject``."""
    return "WITH RECURSIVE " + decoded_topic_cte(table, subject, reader_fields, suffix)


def decoded_topic_cte(table: str, subject: str, reader_fields: list[tuple[str, str]], suffix: str = "") -> str:
    """The common table expressions defining ``decoded<suffix>``, to join into a ``WITH RECURSIVE`` list."""
    missing = " OR ".join(f"list_position(w.fnames, '{name}') IS NULL" for name, _ in reader_fields)
    casts = {"string": "VARCHAR", "int": "INTEGER", "long": "BIGINT", "boolean": "BOOLEAN"}
    ok = (
        "w.\"offset\" IS NOT NULL AND NOT w.bad AND w.p_end = w.n AND NOT ("
        + missing
        + ")"
    )
    fields = ",\n".join(
        f"         CASE WHEN {ok} THEN CAST(w.vals[list_position(w.fnames, '{name}')] AS {casts[t]}) END AS \"{name}\""
        for name, t in reader_fields
    )
    return _DECODE_SQL.format(table=table, subject=subject, missing=missing, fields=fields, s=suffix)
