"""Reference SQL (DuckDB dialect) stating what several jobs return, for tests.

Each constant is one statement over the landed tables registered as views under
their own names (``extract_lines``, ``loaded_rows``).  The SQL reads the raw
lines on its own (dedup, versions, header roles, cell split, numerals), so it is
an independent formulation of the loading rules, not a copy of the Spark plan.
"""

from __future__ import annotations

# Characters trimmed from cells: tab, LF, VT, FF, CR, space, NBSP, the Unicode
# space separators, line and paragraph separators and the byte-order mark.
WS_CODES = [9, 10, 11, 12, 13, 32, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288, 65279]
_WS = "(" + " || ".join(f"chr({c})" for c in WS_CODES) + ")"


def _split(x: str) -> str:
    closed = f"CASE WHEN (length({x}) - length(replace({x}, '\"', ''))) % 2 = 1 THEN {x} || '\"' ELSE {x} END"
    unq = "replace(regexp_replace(c, '\"((?:[^\"]|\"\")*)\"', '\\1', 'g'), '\"\"', '\"')"
    return (
        f"list_transform(regexp_extract_all({closed} || ';', '((?:\"(?:[^\"]|\"\")*\"|[^\";])*);', 1), "
        f"lambda c: trim({unq}, {_WS}))"
    )


def _num(x: str) -> str:
    conv = f"replace(replace(trim({x}, {_WS}), '.', ''), ',', '.')"
    return f"(CASE WHEN regexp_full_match({conv}, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({conv} AS DECIMAL(18,2)) END)"


def _num0(x: str) -> str:
    return f"coalesce({_num(x)}, CAST(0 AS DECIMAL(18,2)))"


LOADED_LINES_CTE = f"""
landed AS (
    SELECT DISTINCT folder, file_name, saved_at, line_no, line FROM extract_lines
),
cleaned AS (
    SELECT folder, file_name, saved_at, line_no,
           regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS text
    FROM landed
),
lines AS (
    SELECT *, trim(text, {_WS}) <> '' AS filled FROM cleaned
),
versions AS (
    SELECT folder, file_name, saved_at,
           min(line_no) FILTER (WHERE filled) AS header_no,
           max(line_no) FILTER (WHERE filled) AS last_no,
           arg_min(text, line_no) FILTER (WHERE filled) AS header_text
    FROM lines GROUP BY folder, file_name, saved_at
),
named AS (
    SELECT *,
        CASE WHEN lower(file_name) LIKE '%qtd%' THEN 'qtd_aprovada'
             WHEN lower(file_name) LIKE '%valor%' THEN 'valor_aprovado' ELSE 'desconhecido' END AS measure,
        TRY_CAST(regexp_extract(file_name, '(?i)([0-9]{{2}})([0-9]{{4}})\\.csv$', 1) AS INTEGER) AS mm,
        TRY_CAST(regexp_extract(file_name, '(?i)([0-9]{{2}})([0-9]{{4}})\\.csv$', 2) AS INTEGER) AS yyyy
    FROM versions
),
dated AS (
    SELECT *, CASE WHEN mm BETWEEN 1 AND 12 THEN make_date(yyyy, mm, 1) END AS period,
           coalesce(header_no < last_no, false) AS enough
    FROM named
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY saved_at DESC) AS rk
        FROM dated WHERE period IS NOT NULL AND enough
    ) WHERE rk = 1
),
headed AS (
    SELECT *, {_split('header_text')} AS header FROM chosen
),
roled AS (
    SELECT *,
        list_position(list_transform(header, lambda h: regexp_matches(h, '(?i)cod.*mun|ibge|^codigo$')), true) AS code_pos,
        list_position(list_transform(header, lambda h: regexp_matches(h, '(?i)munic') AND NOT regexp_matches(h, '(?i)cod|uf|ibge')), true) AS ent_pos
    FROM headed
),
described AS (
    SELECT *, list_transform(header, lambda h, i:
        CASE WHEN lower(h) = 'periodo' THEN 'period'
             WHEN lower(h) = 'conteudo' THEN 'measure'
             WHEN i = code_pos THEN 'code'
             WHEN i = ent_pos THEN 'entity'
             WHEN lower(h) = 'total' THEN 'total'
             WHEN h = '' THEN 'ignored'
             ELSE 'category' END) AS roles
    FROM roled
),
data AS (
    SELECT d.folder, d.file_name, d.saved_at, l.line_no, l.text, d.period, d.measure, d.header, d.roles,
           d.code_pos, d.ent_pos, {_split('l.text')} AS cells
    FROM lines l JOIN described d USING (folder, file_name, saved_at)
    WHERE l.filled AND l.line_no > d.header_no
),
labelled AS (
    SELECT *, cells[ent_pos] AS label, CASE WHEN code_pos IS NOT NULL THEN cells[code_pos] END AS code_cell FROM data
),
entities AS (
    SELECT *,
        CASE WHEN code_pos IS NOT NULL THEN nullif(code_cell, '')
             WHEN regexp_matches(label, '^[0-9]{{6}}') THEN substr(label, 1, 6) END AS entity_code,
        nullif(CASE WHEN code_pos IS NOT NULL THEN label
                    WHEN regexp_matches(label, '^[0-9]{{6}}') THEN trim(substr(label, 7), {_WS})
                    ELSE label END, '') AS entity_name
    FROM labelled
),
body AS (
    SELECT * FROM entities WHERE coalesce(lower(entity_name) <> 'total', true)
),
facts AS (
    SELECT period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
           entity_code, entity_name, header[i] AS category, measure,
           CASE WHEN measure = 'qtd_aprovada' THEN CAST(trunc({_num('cells[i]')}) AS BIGINT) END AS quantity,
           CASE WHEN measure = 'valor_aprovado' THEN {_num('cells[i]')} END AS amount,
           'remote_tab' AS source, folder || '/' || file_name AS source_file
    FROM body, unnest(generate_series(1, len(header))) AS g(i)
    WHERE roles[i] = 'category'
),
total_lines AS (
    SELECT period, entity_code, entity_name, measure,
        CASE WHEN list_position(roles, 'total') IS NOT NULL THEN CAST({_num0("cells[list_position(roles, 'total')]")} AS DECIMAL(28,2))
             ELSE CAST(list_sum(list_transform(generate_series(1, len(header)),
                  lambda i: CASE WHEN roles[i] = 'category' THEN {_num0('cells[i]')} ELSE 0 END)) AS DECIMAL(28,2)) END AS declared
    FROM body WHERE measure IN ('qtd_aprovada', 'valor_aprovado')
),
totals AS (
    SELECT period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month, entity_code, entity_name,
           CAST(sum(CASE WHEN measure = 'qtd_aprovada' THEN CAST(trunc(declared) AS BIGINT) END) AS BIGINT) AS quantity,
           CAST(sum(CASE WHEN measure = 'valor_aprovado' THEN declared END) AS DECIMAL(28,2)) AS amount
    FROM total_lines GROUP BY period, entity_code, entity_name
),
panel AS (
    SELECT period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
           entity_code, entity_name, category,
           CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
    FROM facts WHERE measure IN ('qtd_aprovada', 'valor_aprovado')
    GROUP BY period, entity_code, entity_name, category
)
"""


def _mean_half_up(units: str, n: str, m: int) -> str:
    """Exact mean of whole ``units`` over ``n`` rows, times 1/``m`` units per step, rounded half away from zero to 2 places."""
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({units}) * ((2 * abs(CAST({units} AS HUGEINT)) * {m} + {n}) // (2 * {n})) AS DOUBLE) / 100 END"
    )


def _with(select: str) -> str:
    return f"WITH {LOADED_LINES_CTE}\n{select}"


LOADED_FACTS_SQL = _with(
    "SELECT period, year, month, entity_code, entity_name, category, measure, quantity, amount, source, source_file FROM facts"
)

DECLARED_TOTALS_SQL = _with("SELECT * FROM totals")

MERGED_PANEL_SQL = _with("SELECT * FROM panel")

FILE_LINEAGE_SQL = _with(
    """SELECT DISTINCT folder, file_name, measure, period, CASE WHEN period IS NOT NULL THEN yyyy END AS year,
              CASE WHEN period IS NOT NULL THEN mm END AS month, folder || '/' || file_name AS source_file
       FROM dated"""
)

HEADER_ROLES_SQL = _with(
    """SELECT folder, file_name, CAST(i AS INTEGER) AS col_no, header[i] AS header, roles[i] AS role
       FROM described, unnest(generate_series(1, len(header))) AS g(i)"""
)

MONTHLY_SUMMARY_SQL = _with(
    """SELECT period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
              CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
       FROM totals GROUP BY period HAVING count(quantity) > 0 AND count(amount) > 0 ORDER BY period"""
)

MONTHLY_SERIES_SQL = _with(
    """SELECT period, year, month, count(DISTINCT (entity_code, entity_name)) AS entities,
              CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
       FROM facts WHERE measure IN ('qtd_aprovada', 'valor_aprovado') GROUP BY period, year, month ORDER BY period"""
)

ANNUAL_TOTALS_SQL = _with(
    """SELECT year, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
       FROM totals GROUP BY year ORDER BY year"""
)

HEADLINE_KPIS_SQL = _with(
    """SELECT CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
              count(DISTINCT entity_name) FILTER (WHERE quantity IS NOT NULL) AS entities,
              count(DISTINCT period) FILTER (WHERE quantity IS NOT NULL) AS months,
              sum(quantity) / nullif(count(DISTINCT period) FILTER (WHERE quantity IS NOT NULL), 0) AS quantity_per_month,
              CAST(sum(amount) AS DOUBLE) / nullif(sum(quantity), 0) AS avg_ticket
       FROM totals"""
)

ZERO_SHARE_SQL = _with(
    """SELECT count(*) AS row_count, count(*) FILTER (WHERE quantity = 0) AS zero_rows,
              100.0 * count(*) FILTER (WHERE quantity = 0) / nullif(count(*), 0) AS zero_share_pct
       FROM totals WHERE quantity IS NOT NULL"""
)

AVAILABLE_PERIODS_SQL = _with(
    """SELECT period, CAST(year(period) AS INTEGER) AS year, CAST(month(period) AS INTEGER) AS month,
              CAST(count(*) OVER (PARTITION BY year(period)) AS INTEGER) AS months_in_year,
              count(*) OVER (PARTITION BY year(period)) = 12 AS complete_year
       FROM (SELECT DISTINCT period FROM totals) ORDER BY period"""
)

FACT_ROW_COUNTS_SQL = _with(
    """SELECT period, count(*) AS row_count FROM facts GROUP BY period
       UNION ALL SELECT NULL, count(*) FROM facts"""
)

PERIOD_CATEGORY_SUMMARY_SQL = _with(
    f"""SELECT period, year, month, category, count(DISTINCT (entity_code, entity_name)) AS entities,
              CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
              {_mean_half_up("sum(quantity)", "count(quantity)", 100)} AS avg_quantity,
              {_mean_half_up("sum(CAST(amount * 100 AS BIGINT))", "count(amount)", 1)} AS avg_amount
       FROM facts WHERE measure IN ('qtd_aprovada', 'valor_aprovado')
       GROUP BY period, year, month, category ORDER BY year, month, category"""
)

CATEGORY_TOTALS_SQL = _with(
    """SELECT category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
              CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
       FROM panel GROUP BY category"""
)

ENTITY_TOTALS_BY_NAME_SQL = _with(
    f"""SELECT entity_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
               CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
        FROM totals WHERE entity_name IS NOT NULL AND trim(entity_name, {_WS}) <> '' GROUP BY entity_name"""
)

ENTITY_TOTALS_BY_CODE_SQL = _with(
    """SELECT entity_code, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
              CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
       FROM totals WHERE entity_code IS NOT NULL GROUP BY entity_code"""
)

NAMESAKE_GROUPS_SQL = _with(
    f"""SELECT entity_name, count(DISTINCT entity_code) AS codes, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
        FROM totals WHERE entity_code IS NOT NULL AND entity_name IS NOT NULL AND trim(entity_name, {_WS}) <> ''
        GROUP BY entity_name HAVING count(DISTINCT entity_code) >= 2"""
)

ENTITY_RANKING_SQL = _with(
    """SELECT entity_name, entity_code, count(DISTINCT period) AS periods, CAST(sum(quantity) AS BIGINT) AS quantity,
              CAST(sum(amount) AS DECIMAL(28,2)) AS amount
       FROM panel WHERE quantity > 0 GROUP BY entity_name, entity_code
       ORDER BY quantity DESC, entity_code, entity_name"""
)

PEAK_MONTH_SQL = _with(
    """SELECT period, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
       FROM totals GROUP BY period HAVING count(quantity) > 0 AND count(amount) > 0
       ORDER BY quantity DESC, period LIMIT 1"""
)

YEARLY_GROWTH_SQL = _with(
    """SELECT measure, 2024 AS base_year, 2025 AS comp_year, b AS base_total, c AS comp_total,
              CASE WHEN b <> 0 THEN 100.0 * CAST(c - b AS DOUBLE) / CAST(b AS DOUBLE) END AS growth_pct
       FROM (
         SELECT 1 AS o, 'quantity' AS measure,
                CAST(coalesce(sum(quantity) FILTER (WHERE year = 2024), 0) AS DECIMAL(28,2)) AS b,
                CAST(coalesce(sum(quantity) FILTER (WHERE year = 2025), 0) AS DECIMAL(28,2)) AS c FROM totals
         UNION ALL
         SELECT 2, 'amount', CAST(coalesce(sum(amount) FILTER (WHERE year = 2024), 0) AS DECIMAL(28,2)),
                CAST(coalesce(sum(amount) FILTER (WHERE year = 2025), 0) AS DECIMAL(28,2)) FROM totals
       ) ORDER BY o"""
)

CATEGORY_GROWTH_SQL = _with(
    """SELECT category, base, comp, 100.0 * CAST(comp - base AS DOUBLE) / CAST(base AS DOUBLE) AS growth_pct
       FROM (SELECT category, CAST(coalesce(sum(quantity) FILTER (WHERE year = 2024), 0) AS BIGINT) AS base,
                    CAST(coalesce(sum(quantity) FILTER (WHERE year = 2025), 0) AS BIGINT) AS comp
             FROM panel GROUP BY category)
       WHERE base <> 0 ORDER BY growth_pct, category"""
)

ACTIVE_MONTHS_SQL = _with(
    """SELECT category, 2024 AS year, CAST(count(*) FILTER (WHERE year = 2024 AND q > 0) AS INTEGER) AS active_months
       FROM (SELECT category, year, month, coalesce(sum(quantity), 0) AS q FROM panel GROUP BY category, year, month)
       GROUP BY category"""
)

COMPLETE_CATEGORIES_SQL = _with(
    """SELECT category FROM (SELECT category, year, month, coalesce(sum(quantity), 0) AS q FROM panel GROUP BY ALL)
       GROUP BY category
       HAVING count(*) FILTER (WHERE year = 2024 AND q > 0) = 12 AND count(*) FILTER (WHERE year = 2025 AND q > 0) = 12"""
)

OLD_PERIOD_CATEGORY_SUMMARY_SQL = f"""
SELECT period, year, month, category, count(DISTINCT entity) AS entities,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount,
       {_mean_half_up("sum(quantity)", "count(quantity)", 100)} AS avg_quantity,
       {_mean_half_up("sum(CAST(amount * 100 AS BIGINT))", "count(amount)", 1)} AS avg_amount
FROM loaded_rows GROUP BY period, year, month, category ORDER BY year, month, category
"""

OLD_ENTITY_RANKING_SQL = """
SELECT entity, entity_code, count(DISTINCT period) AS periods, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM loaded_rows WHERE quantity > 0 GROUP BY entity, entity_code ORDER BY quantity DESC
"""

OLD_MONTHLY_SERIES_SQL = """
SELECT period, year, month, count(DISTINCT entity) AS entities, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM loaded_rows GROUP BY period, year, month ORDER BY year, month
"""

OLD_LOAD_REPORT_SQL = """
SELECT period, count(*) AS row_count FROM loaded_rows GROUP BY period
UNION ALL SELECT NULL, count(*) FROM loaded_rows
"""

# Job name -> the reference SQL that states its result.
ORACLE_SQL = {
    "build_panel": MERGED_PANEL_SQL,
    "file_lineage": FILE_LINEAGE_SQL,
    "classify_columns": HEADER_ROLES_SQL,
    "monthly_summary": MONTHLY_SUMMARY_SQL,
    "monthly_series": MONTHLY_SERIES_SQL,
    "annual_totals": ANNUAL_TOTALS_SQL,
    "kpis": HEADLINE_KPIS_SQL,
    "zero_share": ZERO_SHARE_SQL,
    "available_periods": AVAILABLE_PERIODS_SQL,
    "load_report": FACT_ROW_COUNTS_SQL,
    "period_category_summary": PERIOD_CATEGORY_SUMMARY_SQL,
    "category_totals": CATEGORY_TOTALS_SQL,
    "entity_totals": ENTITY_TOTALS_BY_NAME_SQL,
    "entity_totals_by_code": ENTITY_TOTALS_BY_CODE_SQL,
    "namesake_groups": NAMESAKE_GROUPS_SQL,
    "entity_ranking": ENTITY_RANKING_SQL,
    "peak_period": PEAK_MONTH_SQL,
    "year_over_year": YEARLY_GROWTH_SQL,
    "category_growth": CATEGORY_GROWTH_SQL,
    "active_months": ACTIVE_MONTHS_SQL,
    "complete_categories": COMPLETE_CATEGORIES_SQL,
}
