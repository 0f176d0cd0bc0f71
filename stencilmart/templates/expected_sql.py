"""DuckDB reference SQL that gives the expected results of the template queries in tests."""

from __future__ import annotations

_REPEAT_OPENER_PATTERN = r"\$\{repeat order=[0-9]+\}|<repeat order=[0-9]+>"


def _substitute_sql(text: str, bindings: str) -> str:
    return f"""list_reduce(
      list_prepend({{'variable': '', 'value': {text}}},
                   list_filter({bindings}, lambda b: b.variable || b.value IS NOT NULL)),
      lambda t, b: {{'variable': '',
                    'value': replace(t.value, '${{' || b.variable || '}}', b.value)}}
    ).value"""


def _parse_repeats_sql(lines: str) -> str:
    return f"""
SELECT *, regexp_extract(line_text, '{_REPEAT_OPENER_PATTERN}') AS opener,
       try_cast(regexp_extract(opener, '[0-9]+') AS INT) AS wanted,
       if(opener LIKE '<%', '</repeat>', '${{/repeat}}') AS closer,
       substr(line_text, strpos(line_text, opener) + length(opener)) AS rest,
       strpos(rest, closer) AS closer_at
FROM {lines}"""


def _expand_repeats_sql(lines: str, keys: str) -> str:
    return f"""
WITH parsed AS ({_parse_repeats_sql(lines)})
SELECT {keys}, line_no, 0 AS row_no, line_text FROM parsed
WHERE opener = '' OR template_id NOT IN (SELECT template_id FROM repeat_rows)
UNION ALL
SELECT {keys}, line_no, row_no, {_substitute_sql("substr(rest, 1, closer_at - 1)", "cells")}
FROM parsed JOIN repeat_rows USING (template_id)
WHERE spec_no = wanted AND closer_at > 0"""


def _assemble_sql(lines: str, keys: str, order_by: str) -> str:
    return f"""
SELECT {keys},
       coalesce(string_agg(line_text || chr(10), '' ORDER BY {order_by}) FILTER (line_text != ''), '')
         AS script,
       count(*) FILTER (line_text != '') AS line_count
FROM {lines} GROUP BY {keys}"""


_SUBSTITUTED_LINES = f"""(
SELECT set_id, template_id, line_no, {_substitute_sql("line_text", "params")} AS line_text
FROM param_sets JOIN template_lines USING (template_id))"""

SUBSTITUTED_LINES = f"SELECT * EXCLUDE (template_id) FROM {_SUBSTITUTED_LINES}"
EXPANDED_LINES = _expand_repeats_sql("template_lines", "template_id")

RENDERED_SCRIPTS = _assemble_sql(
    f"({_expand_repeats_sql(_SUBSTITUTED_LINES, 'set_id, template_id')})",
    "set_id, template_id",
    "line_no, row_no",
)

SCRIPT_FILES = f"""
SELECT set_id, strlen(script) AS bytes, sha256(script) AS sha256
FROM ({RENDERED_SCRIPTS})"""

ASSEMBLED_TEMPLATES = f"""
SELECT *, length(script) AS char_count
FROM ({_assemble_sql("template_lines", "template_id", "line_no")})"""

PLAIN_STATEMENTS = f"""
SELECT template_id, generate_subscripts(kept, 1)::INT AS statement_no, unnest(kept) AS statement
FROM (SELECT *, list_filter(string_split(script, ';'), lambda p: length(p) > 10) AS kept
      FROM ({ASSEMBLED_TEMPLATES}))"""

RUNNABLE_STATEMENTS = rf"""
WITH tokens AS (
  SELECT template_id, generate_subscripts(found, 1) AS place, unnest(found) AS token
  FROM (SELECT *, regexp_extract_all(
          script, '(?s)''[^'']*''?|"[^"]*"?|--[^\n]*|/\*.*?\*/|/\*.*|[^''";/-]+|.') AS found
        FROM ({ASSEMBLED_TEMPLATES}))
), pieces AS (
  SELECT template_id, piece_no, string_agg(token, '' ORDER BY place) AS piece
  FROM (SELECT *, count(*) FILTER (token = ';')
                  OVER (PARTITION BY template_id ORDER BY place) AS piece_no FROM tokens)
  WHERE token != ';' GROUP BY 1, 2
  HAVING bool_or(NOT regexp_full_match(token, '(?s)--.*|/\*.*|[ \t\n]*'))
)
SELECT template_id,
       row_number() OVER (PARTITION BY template_id ORDER BY piece_no)::INT AS statement_no,
       trim(piece, ' ' || chr(9) || chr(10)) AS statement
FROM pieces"""

PARAMETER_ENTRIES = """
SELECT set_id, generate_subscripts(params, 1)::INT AS entry_no,
       unnest(params).variable AS variable, unnest(params).value AS value
FROM param_sets"""

UNRESOLVED_PLACEHOLDERS = rf"""
SELECT *, count(*) AS occurrences
FROM (SELECT set_id, template_id,
             unnest(regexp_extract_all(script, '\$\{{([A-Za-z0-9_]+)\}}', 1)) AS name
      FROM ({RENDERED_SCRIPTS}))
GROUP BY ALL"""

MALFORMED_REPEATS = f"""
SELECT * FROM (
  SELECT template_id, line_no,
    CASE WHEN closer_at = 0 THEN 'unclosed'
         WHEN len(regexp_extract_all(line_text, '{_REPEAT_OPENER_PATTERN}')) > 1 THEN 'several_blocks'
         WHEN NOT EXISTS (SELECT 1 FROM repeat_rows r
                          WHERE r.template_id = p.template_id AND spec_no = wanted)
           THEN 'unknown_spec'
         WHEN trim(line_text, ' ' || chr(9)) != opener || substr(rest, 1, closer_at - 1) || closer
           THEN 'text_outside' END AS problem
  FROM ({_parse_repeats_sql("template_lines")}) p WHERE opener != '')
WHERE problem IS NOT NULL"""

TABLE_ACTIONS = r"""
WITH scripts AS (
  SELECT template_id, string_split(translate(
           string_agg(split_part(line_text, '--', 1), chr(10) ORDER BY line_no),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ';') AS pieces
  FROM template_lines GROUP BY 1
), statements AS (
  SELECT template_id, generate_subscripts(pieces, 1)::INT AS statement_no,
         regexp_extract_all(unnest(pieces), '[^ \t\n,()]+') AS w
  FROM scripts
), mentions AS (
  SELECT template_id, statement_no, unnest(list_transform(w, lambda word, i: CASE
    WHEN w[i:i + 4] = ['create', 'table', 'if', 'not', 'exists'] THEN ['create', w[i + 5]]
    WHEN w[i:i + 1] = ['create', 'table'] THEN ['create', w[i + 2]]
    WHEN w[i:i + 3] = ['drop', 'table', 'if', 'exists'] THEN ['drop', w[i + 4]]
    WHEN w[i:i + 1] = ['drop', 'table'] THEN ['drop', w[i + 2]]
    WHEN w[i:i + 1] = ['insert', 'into'] THEN ['insert', w[i + 2]]
    WHEN word = 'update' THEN ['update', w[i + 1]]
    WHEN word = 'from' AND i > 1 AND w[i - 1] = 'delete' THEN ['delete', w[i + 1]]
    WHEN word IN ('from', 'join') THEN ['read', w[i + 1]] END)) AS mention
  FROM statements
)
SELECT DISTINCT template_id, statement_no, mention[1] AS action, mention[2] AS table_name
FROM mentions WHERE mention[2] IS NOT NULL"""

CLEANUP_PROBLEMS = f"""
WITH actions AS ({TABLE_ACTIONS}),
creates AS (SELECT template_id, table_name, max(statement_no) AS statement_no FROM actions
            WHERE action = 'create' GROUP BY ALL),
drops AS (SELECT * FROM actions WHERE action = 'drop')
SELECT template_id, table_name, 'left_behind' AS problem, statement_no FROM creates c
ANTI JOIN drops d ON c.template_id = d.template_id AND c.table_name = d.table_name
                     AND d.statement_no > c.statement_no
UNION ALL
SELECT template_id, table_name, 'never_created', min(statement_no)
FROM drops ANTI JOIN creates USING (template_id, table_name) GROUP BY 1, 2"""

RUN_LEVELS = f"""
WITH RECURSIVE actions AS MATERIALIZED ({TABLE_ACTIONS}),
needs AS MATERIALIZED (
  SELECT DISTINCT template_id, l.statement_no, e.statement_no AS earlier
  FROM actions l JOIN actions e USING (template_id, table_name)
  WHERE e.statement_no < l.statement_no AND (l.action != 'read' OR e.action != 'read')
), chains AS (
  SELECT template_id, statement_no, 1 AS level FROM actions
  UNION
  SELECT n.template_id, n.statement_no, level + 1
  FROM chains c JOIN needs n ON n.template_id = c.template_id AND earlier = c.statement_no
)
SELECT template_id, statement_no, count(earlier)::INT AS depends_on, level
FROM (SELECT template_id, statement_no, max(level) AS level FROM chains GROUP BY ALL)
LEFT JOIN needs USING (template_id, statement_no)
GROUP BY ALL"""
