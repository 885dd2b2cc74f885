"""Reference SQL (DuckDB dialect) for the jobs of ``jobs.py``, used by the tests as an oracle.

Each constant states what one job returns, written independently of the Spark
code: plain SQL over the stored tables registered as views under their names
(request_lines, load_lines, routing, allowed_recipients, outbox_files,
exports). Run it with DuckDB's TimeZone set to UTC.
"""

from __future__ import annotations

# Python's str.strip set: ASCII controls \t..\r, U+001C..U+001F, U+0085, Zs, U+2028, U+2029.
_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Zs}\x{2028}\x{2029}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN {x} IS NULL OR {s} = '' OR lower({s}) IN ('nan', 'none') THEN '' "
        f"WHEN regexp_full_match({s}, '[0-9]+\\.0+') THEN split_part({s}, '.', 1) ELSE {s} END)"
    )


def _qty(x: str) -> str:
    s = _strip(x)
    return (
        f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(TRY_CAST({s} AS DOUBLE) AS DECIMAL(28,6)) END, 0::DECIMAL(28,6))"
    )


def _fmt_qty(x: str) -> str:
    d = f"CAST({x} AS DOUBLE)"
    return (
        f"(CASE WHEN {d} = floor({d}) THEN format('{{:,}}', CAST({d} AS HUGEINT)) "
        f"ELSE rtrim(rtrim(format('{{:,.2f}}', {d}), '0'), '.') END)"
    )


def _clean_strip(x: str) -> str:
    c = _clean(x)
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN "
        f"CASE WHEN ltrim({c}, '0') = '' THEN '0' ELSE ltrim({c}, '0') END ELSE {c} END)"
    )


def _pick(table: str, pick: str) -> str:
    if pick == "max":
        return f"SELECT run_id, max(exported_at) AS exported_at FROM {table} GROUP BY run_id"
    return (
        "SELECT run_id, coalesce(max(exported_at) FILTER (WHERE rk = 2), max(exported_at)) AS exported_at "
        f"FROM (SELECT DISTINCT run_id, exported_at, dense_rank() OVER (PARTITION BY run_id ORDER BY exported_at DESC) AS rk "
        f"FROM {table}) GROUP BY run_id"
    )


def _chain(p: str = "", pick: str = "max", flag_unrequested: bool = False, strip_zeros: bool = False) -> str:
    """The CTE chain of the report; `p` prefixes every CTE name, `pick` chooses the export per run.

    pick 'max' takes each run's latest export; 'previous' the latest earlier one, else the latest.
    """
    ck = _clean_strip if strip_zeros else _clean
    unreq = "WHEN requested_qty = 0 AND loaded_qty > 0 THEN 'No Solicitado'" if flag_unrequested else ""
    return f"""
{p}req_latest AS ({_pick('request_lines', pick)}),
{p}req_cur AS (
  SELECT DISTINCT r.run_id, r.exported_at, r.line_no, r.item_code, r.product_name, r.quantity
  FROM request_lines r JOIN {p}req_latest l ON r.run_id = l.run_id AND r.exported_at = l.exported_at),
{p}load_latest AS ({_pick('load_lines', pick)}),
{p}load_cur AS (
  SELECT DISTINCT r.run_id, r.exported_at, r.line_no, r.item_code, r.original_code, r.quantity,
         r.issue_status, r.pallet_id, r.project, r.load_sheet
  FROM load_lines r JOIN {p}load_latest l ON r.run_id = l.run_id AND r.exported_at = l.exported_at),
{p}selected AS (
  SELECT run_id, line_no, {ck('item_code')} AS item_code, {ck('original_code')} AS original_code,
         {_qty('quantity')} AS quantity, pallet_id
  FROM {p}load_cur WHERE {_strip('issue_status')} = 'Seleccionado'),
{p}credited AS (
  SELECT *, CASE WHEN original_code NOT IN ('', '0') THEN original_code ELSE item_code END AS credit_code
  FROM {p}selected),
{p}sub_lines AS (
  SELECT * FROM {p}selected WHERE original_code NOT IN ('', '0') AND original_code <> item_code),
{p}pairs AS (
  SELECT run_id, original_code, item_code, sum(quantity) AS quantity
  FROM {p}sub_lines GROUP BY ALL),
{p}sub_summary AS (
  SELECT run_id, original_code, sum(quantity) AS substituted_qty,
         string_agg(item_code || ' (' || {_fmt_qty('quantity')} || ')', ', ' ORDER BY item_code) AS details
  FROM {p}pairs GROUP BY ALL),
{p}req_totals AS (
  SELECT run_id, {ck('item_code')} AS item_code, product_name, sum({_qty('quantity')}) AS requested_qty
  FROM {p}req_cur WHERE product_name IS NOT NULL GROUP BY ALL),
{p}per_pallet AS (
  SELECT run_id, credit_code, pallet_id, sum(quantity) AS quantity, min(line_no) AS first_line
  FROM {p}credited GROUP BY ALL),
{p}load_totals AS (
  SELECT run_id, credit_code, sum(quantity) AS loaded_qty,
         coalesce(string_agg(pallet_id, ', ' ORDER BY first_line), '') AS pallets
  FROM {p}per_pallet GROUP BY ALL),
{p}joined AS (
  SELECT coalesce(q.run_id, l.run_id) AS run_id, coalesce(q.item_code, l.credit_code) AS item_code,
         q.product_name, coalesce(CAST(trunc(q.requested_qty) AS BIGINT), 0) AS requested_qty,
         coalesce(CAST(trunc(l.loaded_qty) AS BIGINT), 0) AS loaded_qty, l.pallets,
         s.substituted_qty, s.details
  FROM {p}req_totals q FULL OUTER JOIN {p}load_totals l ON q.run_id = l.run_id AND q.item_code = l.credit_code
  LEFT JOIN {p}sub_summary s ON s.run_id = l.run_id AND s.original_code = l.credit_code),
{p}report AS (
  SELECT run_id, item_code, coalesce(product_name, 'Artículo no en la solicitud original') AS product_name,
    CASE WHEN loaded_qty = 0 AND requested_qty > 0 THEN 'Pendiente'
         WHEN loaded_qty - requested_qty < 0 THEN 'Incompleto' {unreq}
         WHEN loaded_qty - requested_qty > 0 THEN 'Excedente'
         WHEN loaded_qty - requested_qty = 0 AND requested_qty > 0 THEN 'Completo'
         ELSE 'Revisar' END AS status,
    CASE WHEN details IS NULL THEN '---'
         WHEN requested_qty > 0 THEN
           (CASE WHEN substituted_qty < requested_qty THEN 'Parcial: ' ELSE 'Total: ' END) || details
         ELSE details END AS substituted_by,
    requested_qty, loaded_qty, loaded_qty - requested_qty AS difference,
    CASE WHEN requested_qty > 0 THEN loaded_qty / requested_qty ELSE 0.0 END AS fulfilment,
    coalesce(pallets, '---') AS pallets
  FROM {p}joined),
{p}runs AS (SELECT run_id FROM {p}req_cur UNION SELECT run_id FROM {p}load_cur),
{p}meta AS (
  SELECT run_id,
    arg_min({_strip('project')}, line_no) FILTER (WHERE project IS NOT NULL) AS project,
    arg_min({_strip('load_sheet')}, line_no) FILTER (WHERE load_sheet IS NOT NULL) AS load_sheet
  FROM {p}load_cur GROUP BY run_id),
{p}run_meta AS (
  SELECT rr.run_id, coalesce(mm.project, 'Sin_Nombre') AS project,
         coalesce(mm.load_sheet, 'Sin_Hoja') AS load_sheet
  FROM {p}runs rr LEFT JOIN {p}meta mm ON mm.run_id = rr.run_id),
{p}summaries AS (
  SELECT r.run_id, m.project, m.load_sheet,
    CAST(sum(requested_qty) AS BIGINT) AS total_requested, CAST(sum(loaded_qty) AS BIGINT) AS total_loaded,
    CASE WHEN sum(requested_qty) > 0 THEN sum(loaded_qty) / sum(requested_qty) ELSE 0.0 END AS overall_fulfilment,
    count(*) FILTER (WHERE status = 'Pendiente') AS pending_items
  FROM {p}report r JOIN {p}run_meta m USING (run_id) GROUP BY ALL)
"""


CURRENT_LINES = _chain()


def _with(select: str, more_ctes: str = "") -> str:
    ctes = CURRENT_LINES.rstrip() + (",\n" + more_ctes.strip() if more_ctes else "")
    return f"WITH {ctes}\n{select}"


RECONCILED_REPORT = _with("SELECT * FROM report")

RUN_SUMMARIES = _with("SELECT * FROM summaries")

RUN_METADATA = _with("SELECT * FROM run_meta")

LOADED_TOTALS = _with("SELECT run_id, credit_code, loaded_qty FROM load_totals")

PALLET_LISTS = _with("SELECT run_id, credit_code, pallets FROM load_totals")

REQUESTED_TOTALS = _with("SELECT * FROM req_totals")

SELECTED_LINES = _with("SELECT * FROM selected")

CREDITED_LINES = _with("SELECT * FROM credited")

SUBSTITUTION_LINES = _with("SELECT * FROM sub_lines")

SUBSTITUTION_PAIRS = _with("SELECT * FROM pairs")

SUBSTITUTION_TOTALS = _with("SELECT run_id, original_code, substituted_qty FROM sub_summary")

SUBSTITUTION_DETAILS = _with("SELECT run_id, original_code, details FROM sub_summary")

SUBSTITUTION_LABELS = _with("SELECT run_id, item_code, product_name, substituted_by FROM report")

MATCHED_ITEMS = _with(
    """SELECT coalesce(q.run_id, l.run_id) AS run_id, coalesce(q.item_code, l.credit_code) AS item_code,
       q.product_name, coalesce(CAST(trunc(q.requested_qty) AS BIGINT), 0) AS requested_qty,
       coalesce(CAST(trunc(l.loaded_qty) AS BIGINT), 0) AS loaded_qty
FROM req_totals q FULL OUTER JOIN load_totals l ON q.run_id = l.run_id AND q.item_code = l.credit_code"""
)

STATUS_COUNTS = _with(
    """SELECT run_id, count(*) FILTER (WHERE status = 'Completo') AS complete,
       count(*) FILTER (WHERE status = 'Incompleto') AS incomplete,
       count(*) FILTER (WHERE status = 'Pendiente') AS pending,
       count(*) FILTER (WHERE status IN ('Excedente', 'No Solicitado')) AS excess
FROM report GROUP BY run_id"""
)

PRIORITY_ORDER = _with(
    """SELECT run_id, item_code, product_name, status_rank,
       row_number() OVER (PARTITION BY run_id ORDER BY status_rank, item_code, product_name) AS position
FROM (SELECT *, CASE status WHEN 'Incompleto' THEN 1 WHEN 'Pendiente' THEN 2 WHEN 'Completo' THEN 3
        WHEN 'Excedente' THEN 4 WHEN 'No Solicitado' THEN 5 WHEN 'Revisar' THEN 6 ELSE 99 END AS status_rank
      FROM report)"""
)

REQUESTED_ITEMS = _with(
    """SELECT run_id, item_code, product_name, status, requested_qty, loaded_qty,
       greatest(-difference, 0) AS shortfall, greatest(difference, 0) AS surplus
FROM report WHERE requested_qty > 0"""
)

CLEAN_CODE_MAP = f"""
SELECT raw_code, {_clean('raw_code')} AS clean_code FROM (
  SELECT item_code AS raw_code FROM request_lines UNION SELECT item_code FROM load_lines
  UNION SELECT original_code FROM load_lines) WHERE raw_code IS NOT NULL"""

QUANTITY_MAP = f"""
SELECT raw_quantity, {_qty('raw_quantity')} AS value FROM (
  SELECT quantity AS raw_quantity FROM request_lines UNION SELECT quantity FROM load_lines)
WHERE raw_quantity IS NOT NULL"""


def _latest(table: str, side: str) -> str:
    return f"""
SELECT run_id, '{side}' AS side, max(exported_at) AS current_exported_at,
       arg_max(distinct_rows, exported_at) AS current_lines, count(*) - 1 AS superseded_exports,
       sum(distinct_rows) - arg_max(distinct_rows, exported_at) AS superseded_lines,
       sum(n) - sum(distinct_rows) AS repeated_rows
FROM (SELECT run_id, exported_at, count(*) AS distinct_rows, sum(n) AS n
      FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY ALL)
GROUP BY run_id"""


LATEST_EXPORTS = _latest("request_lines", "request") + "\nUNION ALL\n" + _latest("load_lines", "loaded")


RECIPIENTS = f"""
WITH r AS (SELECT line_no, {_strip('line')} AS recipient FROM allowed_recipients)
SELECT line_no, recipient FROM r WHERE recipient <> '' AND NOT starts_with(recipient, '#') AND contains(recipient, '@')"""

AUTHORIZED_RECIPIENTS = f"""
WITH allowed AS ({RECIPIENTS})
SELECT run_id, recipient FROM routing WHERE recipient IN (SELECT recipient FROM allowed)"""

RECIPIENT_COVERAGE = f"""
WITH allowed AS ({RECIPIENTS})
SELECT recipient, count(*) AS runs,
       coalesce(recipient IN (SELECT recipient FROM allowed), false) AS authorised
FROM routing GROUP BY recipient"""

_STAMP = "strftime(generated_at, '%Y%m%d_%H%M%S')"
_NAMES = f"""
names AS (
  SELECT s.run_id, s.project, s.load_sheet, r.generated_at,
    'Conciliacion_' || translate(s.project, ' /\\', '_--') || '_' || translate(s.load_sheet, ' /\\', '_--')
      || '_' || {_STAMP} AS stem
  FROM summaries s JOIN routing r USING (run_id))"""

ARTIFACT_NAMES = _with(
    """SELECT run_id, stem || '.csv' AS file_name, stem || '_metadata.json' AS manifest_name,
       stem || '_email.html' AS body_name FROM names""",
    _NAMES,
)

MANIFESTS = _with(
    """SELECT n.run_id,
  strftime(generated_at, '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN microsecond(generated_at) % 1000000 <> 0
            THEN '.' || lpad(CAST(microsecond(generated_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
    AS fecha_generacion,
  stem || '.csv' AS nombre_archivo, 'informes/' || stem || '.csv' AS ruta_archivo,
  project AS obra, load_sheet AS hoja_carga, a.recipient AS correo_destino,
  a.recipient IS NOT NULL AS enviar_correo
FROM names n LEFT JOIN authorized a USING (run_id)""",
    f"""{_NAMES.strip()},
allowed AS ({RECIPIENTS}),
authorized AS (SELECT run_id, recipient FROM routing WHERE recipient IN (SELECT recipient FROM allowed))""",
)

UNROUTED_RUNS = _with(
    """SELECT s.run_id, CASE WHEN r.run_id IS NULL THEN 'no_routing' WHEN r.recipient IS NULL THEN 'no_recipient'
                      ELSE 'not_authorised' END AS reason
FROM (SELECT DISTINCT run_id FROM report) s LEFT JOIN routing r USING (run_id)
WHERE s.run_id NOT IN (SELECT run_id FROM authorized)""",
    f"""allowed AS ({RECIPIENTS}),
authorized AS (SELECT run_id, recipient FROM routing WHERE recipient IN (SELECT recipient FROM allowed))""",
)

REPORT_LATENCY = f"""
WITH latest AS ({LATEST_EXPORTS}),
per_run AS (SELECT run_id, max(current_exported_at) AS latest_export_at FROM latest GROUP BY run_id)
SELECT run_id, latest_export_at, generated_at,
       CAST(floor((epoch_us(generated_at) - epoch_us(latest_export_at)) / 1e6) AS BIGINT) AS latency_seconds
FROM per_run JOIN routing USING (run_id)"""

_TEXT_KEYS = ["fecha_generacion", "nombre_archivo", "ruta_archivo", "obra", "hoja_carga", "correo_destino"]
_MANIFEST_ROWS = (
    "SELECT path, modified_at, "
    + ", ".join(
        f"CASE WHEN json_type(content, '$.{k}') = 'VARCHAR' THEN content ->> '$.{k}' END AS {k}" for k in _TEXT_KEYS
    )
    + ", CASE WHEN json_type(content, '$.enviar_correo') = 'BOOLEAN' "
    "THEN CAST(content ->> '$.enviar_correo' AS BOOLEAN) END AS enviar_correo "
    "FROM outbox_files WHERE ends_with(path, '_metadata.json') AND json_valid(content) "
    "AND json_type(content) = 'OBJECT'"
)

MANIFEST_ROWS = _MANIFEST_ROWS

MALFORMED_MANIFESTS = """
SELECT path, modified_at,
  CASE WHEN NOT coalesce(json_valid(content) AND json_type(content) = 'OBJECT', false) THEN 'unparseable'
       ELSE 'missing_key' END AS reason
FROM outbox_files WHERE ends_with(path, '_metadata.json')
  AND NOT coalesce(json_valid(content) AND json_type(content) = 'OBJECT'
      AND json_exists(content, '$.fecha_generacion') AND json_exists(content, '$.nombre_archivo')
      AND json_exists(content, '$.ruta_archivo') AND json_exists(content, '$.obra')
      AND json_exists(content, '$.hoja_carga') AND json_exists(content, '$.correo_destino')
      AND json_exists(content, '$.enviar_correo'), false)"""

_PENDING = f"""
pending AS (
  SELECT path, modified_at, correo_destino AS recipient,
    'Informe de Conciliación - ' || coalesce(obra, '') || ' - Hoja ' || coalesce(hoja_carga, '') AS subject,
    nombre_archivo AS attachment_name, ruta_archivo AS attachment_path,
    'informes/' || regexp_replace(nombre_archivo, '\\.(csv|xlsx)$', '_email.html') AS body_path
  FROM ({_MANIFEST_ROWS}) m
  WHERE modified_at = (SELECT max(modified_at) FROM ({_MANIFEST_ROWS}) m2 WHERE m2.path = m.path)
    AND enviar_correo),
latest AS (SELECT path, max(modified_at) AS modified_at, arg_max(content, modified_at) AS content
           FROM outbox_files GROUP BY path),
ready AS (
  SELECT p.*, b.content AS body, a.content AS attachment,
         p.recipient IS NOT NULL AND b.content IS NOT NULL AND a.content IS NOT NULL AS ready
  FROM pending p LEFT JOIN latest b ON b.path = p.body_path LEFT JOIN latest a ON a.path = p.attachment_path)"""

PENDING_DELIVERIES = f"WITH {_PENDING.strip()}\nSELECT * FROM pending"

DELIVERIES_READY = (
    f"WITH {_PENDING.strip()}\n"
    "SELECT path, recipient, subject, body, attachment_name, attachment, ready FROM ready"
)

DAILY_DELIVERIES = (
    f"WITH {_PENDING.strip()}\n"
    "SELECT CAST(modified_at AS DATE) AS day, recipient, count(*) AS deliveries, count(*) FILTER (WHERE ready) AS ready "
    "FROM ready GROUP BY ALL"
)

EARLY_MANIFESTS = (
    f"WITH {_PENDING.strip()},\nfirst AS (SELECT path, min(modified_at) AS first_at FROM outbox_files GROUP BY path)\n"
    "SELECT p.path, p.body_path, CAST(floor((epoch_us(b.first_at) - epoch_us(m.first_at)) / 1000) AS BIGINT) AS lag_ms "
    "FROM pending p JOIN first m ON m.path = p.path JOIN first b ON b.path = p.body_path WHERE b.first_at > m.first_at"
)

EXPIRED_ARTIFACTS = """
SELECT path, max(modified_at) AS modified_at,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(max(modified_at))) / 86400e6) AS BIGINT) AS age_days
FROM outbox_files GROUP BY path
HAVING floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(max(modified_at))) / 86400e6) > 10"""

OVERWRITTEN_ARTIFACTS = """
SELECT path, count(*) AS versions, min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM outbox_files GROUP BY path HAVING count(*) > 1"""

OUTBOX_CONSISTENCY = """
WITH names AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM outbox_files),
typed AS (
  SELECT name, CASE WHEN ends_with(name, '_metadata.json') THEN '_metadata.json'
                    WHEN ends_with(name, '_email.html') THEN '_email.html'
                    WHEN ends_with(name, '.csv') THEN '.csv' WHEN ends_with(name, '.xlsx') THEN '.xlsx' END AS suffix
  FROM names WHERE NOT starts_with(name, '~$')),
stems AS (SELECT left(name, length(name) - length(suffix)) AS stem, suffix FROM typed WHERE suffix IS NOT NULL)
SELECT stem, bool_or(suffix = '_metadata.json') AS has_manifest, bool_or(suffix = '_email.html') AS has_body,
       bool_or(suffix IN ('.csv', '.xlsx')) AS has_attachment
FROM stems GROUP BY stem
HAVING NOT (bool_or(suffix = '_metadata.json') AND bool_or(suffix = '_email.html') AND bool_or(suffix IN ('.csv', '.xlsx')))"""


REPORT_FLAG_UNREQUESTED = f"WITH {_chain(flag_unrequested=True).strip()}\nSELECT * FROM report"

REPORT_STRIP_LEADING_ZEROS = f"WITH {_chain(strip_zeros=True).strip()}\nSELECT * FROM report"

REPORT_CHANGES = f"""
WITH {_chain().strip()},
{_chain('old_', pick='previous').strip()},
reexported AS (
  SELECT run_id FROM (SELECT run_id, count(DISTINCT exported_at) AS n FROM request_lines GROUP BY run_id) WHERE n > 1
  UNION SELECT run_id FROM (SELECT run_id, count(DISTINCT exported_at) AS n FROM load_lines GROUP BY run_id) WHERE n > 1),
o AS (SELECT * FROM old_report WHERE run_id IN (SELECT run_id FROM reexported)),
n AS (SELECT * FROM report WHERE run_id IN (SELECT run_id FROM reexported))
SELECT coalesce(o.run_id, n.run_id) AS run_id, coalesce(o.item_code, n.item_code) AS item_code,
       coalesce(o.product_name, n.product_name) AS product_name,
       o.status AS old_status, n.status AS new_status, o.requested_qty AS old_requested_qty,
       n.requested_qty AS new_requested_qty, o.loaded_qty AS old_loaded_qty, n.loaded_qty AS new_loaded_qty
FROM o FULL OUTER JOIN n ON o.run_id = n.run_id AND o.item_code = n.item_code AND o.product_name = n.product_name
WHERE o.status IS DISTINCT FROM n.status OR o.requested_qty IS DISTINCT FROM n.requested_qty
   OR o.loaded_qty IS DISTINCT FROM n.loaded_qty"""

STATUS_LABEL_VARIANTS = f"""
SELECT issue_status, count(*) AS rows, {_strip('issue_status')} = 'Seleccionado' AS ships
FROM load_lines WHERE issue_status IS NOT NULL AND issue_status <> 'Seleccionado'
  AND lower({_strip('issue_status')}) = 'seleccionado'
GROUP BY issue_status"""

CODE_QUALITY = _with(
    f"""SELECT run_id, side, count(*) AS lines, count(*) FILTER (WHERE c = '') AS blank_codes,
       count(*) FILTER (WHERE item_code IS NOT NULL AND item_code <> c AND c <> '') AS reformatted_codes
FROM (SELECT run_id, 'request' AS side, item_code, {_clean('item_code')} AS c FROM req_cur
      UNION ALL SELECT run_id, 'loaded', item_code, {_clean('item_code')} FROM load_cur)
GROUP BY run_id, side"""
)

_NUMBER = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

BAD_QUANTITIES = _with(
    f"""SELECT run_id, side, line_no, quantity FROM (
  SELECT run_id, 'request' AS side, line_no, quantity FROM req_cur
  UNION ALL SELECT run_id, 'loaded', line_no, quantity FROM load_cur)
WHERE quantity IS NULL OR NOT regexp_full_match({_strip('quantity')}, {_NUMBER})"""
)

NEGATIVE_LOADS = _with("SELECT run_id, line_no, item_code, credit_code, quantity FROM credited WHERE quantity < 0")

NAME_CONFLICTS = _with(
    f"""SELECT run_id, item_code, count(*) AS names, string_agg(product_name, ' | ' ORDER BY product_name) AS name_list
FROM (SELECT DISTINCT run_id, {_clean('item_code')} AS item_code, product_name FROM req_cur WHERE product_name IS NOT NULL)
GROUP BY run_id, item_code HAVING count(*) >= 2"""
)

NAMELESS_REQUEST_LINES = _with(
    f"""SELECT run_id, line_no, {_clean('item_code')} AS item_code, {_qty('quantity')} AS quantity
FROM req_cur WHERE product_name IS NULL"""
)

UNSELECTED_LINES = _with(
    f"""SELECT run_id, issue_status, count(*) AS lines, sum({_qty('quantity')}) AS units
FROM load_cur WHERE {_strip('issue_status')} IS DISTINCT FROM 'Seleccionado' GROUP BY run_id, issue_status"""
)

MULTI_SHEET_RUNS = _with(
    f"""SELECT s.run_id, count(*) AS sheets, string_agg(sheet, ', ' ORDER BY sheet) AS sheet_list,
       any_value(m.load_sheet) AS labelled_as
FROM (SELECT DISTINCT run_id, {_strip('load_sheet')} AS sheet FROM load_cur WHERE load_sheet IS NOT NULL) s
LEFT JOIN run_meta m USING (run_id)
GROUP BY s.run_id HAVING count(*) >= 2"""
)

DUPLICATE_INGESTIONS = """
SELECT side, run_id, exported_at, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM (SELECT 'request' AS side, run_id, exported_at, n FROM (SELECT *, count(*) AS n FROM request_lines GROUP BY ALL)
      UNION ALL SELECT 'loaded', run_id, exported_at, n FROM (SELECT *, count(*) AS n FROM load_lines GROUP BY ALL))
GROUP BY side, run_id, exported_at HAVING sum(n) > count(*)"""

SITE_FULFILMENT = _with(
    """SELECT project, count(*) AS runs, sum(total_requested) AS total_requested, sum(total_loaded) AS total_loaded,
       CASE WHEN sum(total_requested) > 0 THEN sum(total_loaded) / sum(total_requested) ELSE 0.0 END AS fulfilment,
       sum(pending_items) AS pending_items, count(*) FILTER (WHERE pending_items > 0) AS runs_with_pending
FROM summaries GROUP BY project"""
)

MONTHLY_FULFILMENT = f"""
WITH {_chain().strip()},
latest AS ({LATEST_EXPORTS}),
months AS (SELECT run_id, strftime(max(current_exported_at), '%Y-%m') AS month FROM latest GROUP BY run_id)
SELECT month, count(DISTINCT run_id) AS runs, sum(requested_qty) AS total_requested, sum(loaded_qty) AS total_loaded,
       CASE WHEN sum(requested_qty) > 0 THEN sum(loaded_qty) / sum(requested_qty) ELSE 0.0 END AS fulfilment,
       count(*) FILTER (WHERE status = 'Completo') AS items_complete,
       count(*) FILTER (WHERE status IN ('Incompleto', 'Pendiente')) AS items_short
FROM report JOIN months USING (run_id) GROUP BY month"""

ITEM_SHORTFALL_RANKING = _with(
    """SELECT CAST(row_number() OVER (ORDER BY short_units DESC, item_code) AS INTEGER) AS rank, item_code, short_units, runs
FROM (SELECT item_code, sum(requested_qty - loaded_qty) AS short_units, count(DISTINCT run_id) AS runs
      FROM report WHERE status IN ('Pendiente', 'Incompleto') AND requested_qty > 0 GROUP BY item_code)
ORDER BY short_units DESC, item_code LIMIT 100"""
)

CHRONIC_PENDING_ITEMS = _with(
    """SELECT project, item_code, count(DISTINCT run_id) FILTER (WHERE requested_qty > 0) AS requested_runs,
       count(DISTINCT run_id) FILTER (WHERE status = 'Pendiente') AS pending_runs,
       count(DISTINCT run_id) FILTER (WHERE status = 'Pendiente')
         / count(DISTINCT run_id) FILTER (WHERE requested_qty > 0) AS pending_share
FROM report JOIN run_meta USING (run_id) GROUP BY project, item_code
HAVING count(DISTINCT run_id) FILTER (WHERE status = 'Pendiente') >= 3"""
)

SITE_ITEM_TOTALS = _with(
    """SELECT project, item_code, count(DISTINCT run_id) AS runs, sum(requested_qty) AS requested_units,
       sum(loaded_qty) AS loaded_units,
       count(DISTINCT run_id) FILTER (WHERE status IN ('Pendiente', 'Incompleto')) AS short_runs,
       CASE WHEN sum(requested_qty) > 0 THEN sum(loaded_qty) / sum(requested_qty) ELSE 0.0 END AS fulfilment
FROM report JOIN run_meta USING (run_id) GROUP BY project, item_code"""
)

SUBSTITUTION_MATRIX = _with(
    "SELECT original_code, item_code, count(DISTINCT run_id) AS runs, sum(quantity) AS units FROM pairs GROUP BY ALL"
)

UNREQUESTED_LOADS = _with(
    """SELECT item_code, count(DISTINCT run_id) AS runs, sum(loaded_qty) AS loaded_units FROM report
WHERE product_name = 'Artículo no en la solicitud original' GROUP BY item_code"""
)

PALLET_CONTENTS = _with(
    """SELECT run_id, pallet_id, count(*) AS lines, count(DISTINCT item_code) AS items, sum(quantity) AS units
FROM selected WHERE pallet_id IS NOT NULL GROUP BY run_id, pallet_id"""
)

LATE_EXPORTS = """
SELECT DISTINCT a.file_name, a.run_id, a.side, a.exported_at, a.landed_at, max(b.exported_at) AS newer_exported_at
FROM (SELECT DISTINCT file_name, run_id, side, exported_at, landed_at FROM exports) a
JOIN (SELECT DISTINCT run_id, side, exported_at, landed_at FROM exports) b
  ON a.run_id = b.run_id AND a.side = b.side AND b.exported_at > a.exported_at AND b.landed_at < a.landed_at
GROUP BY ALL"""

ITEM_CATALOGUE = _with(
    """SELECT c.item_code, coalesce(
      (SELECT n.name FROM item_names n WHERE n.item_code = c.item_code AND n.side = 'r' ORDER BY n.n DESC, n.name LIMIT 1),
      (SELECT n.name FROM item_names n WHERE n.item_code = c.item_code AND n.side = 'l' ORDER BY n.n DESC, n.name LIMIT 1)) AS item_name,
  count(DISTINCT name) AS names, count(DISTINCT run_id) FILTER (WHERE side = 'r') AS requested_runs,
  count(DISTINCT run_id) FILTER (WHERE side = 'l') AS loaded_runs, min(exported_at) AS first_seen, max(exported_at) AS last_seen
FROM item_lines c GROUP BY c.item_code""",
    f"""item_lines AS (
  SELECT 'r' AS side, run_id, exported_at, {_clean('item_code')} AS item_code, nullif({_strip('product_name')}, '') AS name
  FROM (SELECT DISTINCT t.* FROM request_lines t JOIN req_latest USING (run_id, exported_at)) WHERE {_clean('item_code')} <> ''
  UNION ALL
  SELECT 'l', run_id, exported_at, {_clean('item_code')}, nullif({_strip('product_name')}, '')
  FROM (SELECT DISTINCT t.* FROM load_lines t JOIN load_latest USING (run_id, exported_at)) WHERE {_clean('item_code')} <> ''),
item_names AS (SELECT side, item_code, name, count(*) AS n FROM item_lines WHERE name IS NOT NULL GROUP BY ALL)""",
)

_SHORT_ITEMS = """short_items AS (
  SELECT run_id, item_code, CAST(-sum(difference) AS BIGINT) AS short_units FROM report
  WHERE requested_qty > 0 AND status IN ('Pendiente', 'Incompleto') AND item_code <> '' GROUP BY ALL)"""

BACKORDER_FOLLOWUP = _with(
    """SELECT s.run_id, s.item_code, m.project, s.short_units, g.run_id AS next_run_id, g.run_at AS next_loaded_at,
  g.loaded_qty AS next_loaded_qty, CAST(floor((epoch_us(g.run_at) - epoch_us(t.run_at)) / 86400000000) AS BIGINT) AS waited_days
FROM short_items s JOIN run_meta m USING (run_id) JOIN run_times t USING (run_id)
LEFT JOIN received g ON g.project = m.project AND g.item_code = s.item_code AND g.run_at > t.run_at
WHERE m.project <> 'Sin_Nombre'
QUALIFY row_number() OVER (PARTITION BY s.run_id, s.item_code ORDER BY g.run_at, g.run_id) = 1""",
    _SHORT_ITEMS + """,
run_times AS (SELECT run_id, max(exported_at) AS run_at FROM (FROM req_latest UNION ALL FROM load_latest) GROUP BY ALL),
received AS (SELECT DISTINCT run_id, item_code, loaded_qty, project, run_at
  FROM report JOIN run_meta USING (run_id) JOIN run_times USING (run_id) WHERE loaded_qty > 0)""",
)

UNRECORDED_SUBSTITUTIONS = _with(
    """SELECT s.run_id, s.item_code AS original_code, c.item_code, s.short_units, c.units AS loaded_units, count(DISTINCT p.run_id) AS known_runs
FROM short_items s JOIN own_loads c USING (run_id)
JOIN pairs p ON p.original_code = s.item_code AND p.item_code = c.item_code AND p.run_id <> s.run_id
WHERE NOT EXISTS (SELECT 1 FROM req_totals q WHERE q.run_id = s.run_id AND q.item_code = c.item_code)
GROUP BY ALL""",
    _SHORT_ITEMS + """,
own_loads AS (SELECT run_id, item_code, sum(quantity) AS units FROM credited
  WHERE item_code = credit_code AND item_code <> '' GROUP BY ALL HAVING sum(quantity) > 0)""",
)

_WAREHOUSE_REQUESTS = f"""WITH last AS (SELECT greatest(max(requested_at), max(loaded_at)) AS last_at FROM tracked_requests),
requests AS (SELECT upper(coalesce({_strip("warehouse")}, '')) AS warehouse, * EXCLUDE (warehouse),
  CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS made, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS gone FROM tracked_requests)
"""

WAREHOUSE_BACKLOG = _WAREHOUSE_REQUESTS + """, days AS (
  SELECT DISTINCT warehouse, day FROM (SELECT warehouse, unnest([made, gone, due_on]) AS day FROM requests)
  WHERE day <= (SELECT CAST(last_at AT TIME ZONE 'UTC' AS DATE) FROM last))
SELECT d.warehouse, d.day, count(*) FILTER (made = day) AS requested, count(*) FILTER (gone = day) AS loaded,
  count(*) FILTER (made <= day AND (gone IS NULL OR gone > day)) AS open,
  CAST(coalesce(sum(requested_qty) FILTER (made <= day AND (gone IS NULL OR gone > day)), 0) AS BIGINT) AS open_units,
  count(*) FILTER (made <= day AND (gone IS NULL OR gone > day) AND due_on <= day) AS overdue,
  count(*) FILTER (due_on = day) AS due,
  count(*) FILTER (due_on = day AND gone <= day AND loaded_qty >= requested_qty) AS on_time_in_full
FROM days d JOIN requests r USING (warehouse) GROUP BY ALL"""

LOADING_TIMES = _WAREHOUSE_REQUESTS + """, waits AS (
  SELECT warehouse, loaded_at, greatest(CAST(floor((epoch_us(coalesce(loaded_at, (SELECT last_at FROM last))) - epoch_us(requested_at)) / 86400000000) AS BIGINT), 0) AS days
  FROM requests),
steps AS (SELECT w.warehouse, w.days, (SELECT count(*) FROM waits o WHERE o.warehouse = w.warehouse AND o.days >= w.days) AS at_risk, count(loaded_at) AS loaded
  FROM waits w GROUP BY ALL HAVING count(loaded_at) > 0)
SELECT s.*, (SELECT product(1 - e.loaded / e.at_risk) FROM steps e WHERE e.warehouse = s.warehouse AND e.days <= s.days) AS waiting_share FROM steps s"""
