"""Reference SQL (DuckDB dialect) stating what the queries compute.

Each constant is an independent, plain-SQL statement of one query's result
over the raw tables registered as views under their own names
(``pixel_lines``, ``adjacency_lines``, ``matrix_cells``, ``xy_readings``,
``staff``, ``depts``, ``matrix_shapes``).  The test suite runs them in DuckDB and compares the
rows with the Spark queries, so the parsing rules and the graph rounds are
written out here a second time, independently of the Spark code.
"""

from __future__ import annotations

# --- shared fragments -------------------------------------------------------

# Blanks trimmed from a field: space, tab, carriage return.
_BLANKS = "' ' || chr(9) || chr(13)"


def _int(x: str) -> str:
    """A text field as BIGINT, NULL when it is not a signed ASCII integer in range."""
    t = f"trim({x}, {_BLANKS})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


_LENIENT = f"""lenient AS (
  SELECT file_name, line_no, line, captured_at, loaded_at,
         {_int("parts[1]")} AS red, {_int("parts[2]")} AS green, {_int("parts[3]")} AS blue
  FROM (SELECT *, string_split(line, ',') AS parts FROM pixel_lines)
)"""

_VALID = _LENIENT + """,
valid AS (
  SELECT * FROM lenient
  WHERE line IS NOT NULL AND red IS NOT NULL AND green IS NOT NULL AND blue IS NOT NULL
)"""

_HIST = _VALID + """,
hist AS (
  SELECT 1 AS channel, red AS intensity, count(*) AS count FROM valid GROUP BY red
  UNION ALL SELECT 2, green, count(*) FROM valid GROUP BY green
  UNION ALL SELECT 3, blue, count(*) FROM valid GROUP BY blue
)"""

_DECODED = _LENIENT + """,
enc AS (
  SELECT red + 10000 AS e FROM lenient
  UNION ALL SELECT green + 20000 FROM lenient
  UNION ALL SELECT blue + 30000 FROM lenient
),
decoded AS (SELECT CAST(e // 10000 AS INTEGER) AS channel, e % 1000 AS intensity FROM enc)"""

_ADJ = f"""parsed AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(regexp_replace(line, ',+$', ''), ','), lambda x: {_int("x")}) AS nums
  FROM adjacency_lines
),
adj AS (
  SELECT file_name, line_no, nums, nums[1] AS id, nums[2:] AS neighbors FROM parsed
  WHERE line IS NOT NULL AND len(list_filter(nums, lambda x: x IS NULL)) = 0
),
arcs AS (SELECT id AS src, unnest(neighbors) AS dst FROM adj),
heads AS (SELECT DISTINCT id FROM adj)"""


def _rounds(seed: str, arcs: str, n: int) -> str:
    """CTEs l0..ln of minimum-label spreading from ``seed`` along ``arcs``."""
    parts = [f"l0 AS ({seed})"]
    for r in range(1, n + 1):
        parts.append(f"""l{r} AS (
  SELECT id, min(label) AS label FROM (
    SELECT id, label FROM l{r - 1}
    UNION ALL SELECT e.dst AS id, p.label FROM l{r - 1} p JOIN {arcs} e ON e.src = p.id
  ) t GROUP BY id)""")
    return ",\n".join(parts)


_DECLARED_ARCS = "declared_arcs AS (SELECT * FROM arcs WHERE dst IN (SELECT id FROM heads))"
_ENDPOINTS = "endpoints AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs)"

_M_CELLS = "mc AS (SELECT i, j, v FROM matrix_cells WHERE matrix = 'M' AND v IS NOT NULL)"
_N_CELLS = "nc AS (SELECT i, j, v FROM matrix_cells WHERE matrix = 'N' AND v IS NOT NULL)"
_P_CELLS = "pc AS (SELECT i, j, v FROM matrix_cells WHERE matrix = 'P' AND v IS NOT NULL)"

# --- pixel histograms ---------------------------------------------------------

CHANNEL_HISTOGRAM = f"WITH {_HIST} SELECT channel, intensity, count FROM hist"

GREEN_HISTOGRAM = f"WITH {_VALID} SELECT 2 AS channel, green AS intensity, count(*) AS count FROM valid GROUP BY green"

COLOR_COUNTS = f"WITH {_VALID} SELECT red, green, blue, count(*) AS count FROM valid GROUP BY red, green, blue"

SORTED_HISTOGRAM = CHANNEL_HISTOGRAM + " ORDER BY channel, intensity"

PIXEL_HISTOGRAM_PER_FILE = f"""WITH {_VALID}
SELECT file_name, 1 AS channel, red AS intensity, count(*) AS count FROM valid GROUP BY file_name, red
UNION ALL SELECT file_name, 2, green, count(*) FROM valid GROUP BY file_name, green
UNION ALL SELECT file_name, 3, blue, count(*) FROM valid GROUP BY file_name, blue"""

TOP_INTENSITIES_PER_CHANNEL = f"""WITH {_HIST}
SELECT channel, CAST(rank AS INTEGER) AS rank, intensity, count FROM (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY count DESC, intensity) AS rank FROM hist)
WHERE rank <= 3"""

TOP_COLORS = f"""WITH {_VALID}, cc AS (SELECT red, green, blue, count(*) AS count FROM valid GROUP BY ALL)
SELECT CAST(rank AS INTEGER) AS rank, red, green, blue, count FROM (
  SELECT *, row_number() OVER (ORDER BY count DESC, red, green, blue) AS rank FROM cc)
WHERE rank <= 20"""

FORMAT_HISTOGRAM_ROWS = f"""WITH {_HIST}
SELECT '(' || channel || ',' || intensity || ',' || count || ')' AS value FROM hist"""

WRITE_HISTOGRAM_TAB_TEXT = f"""WITH {_HIST}
SELECT channel || ' ' || intensity || chr(9) || count AS value FROM hist"""

LATEST_DELIVERY = """SELECT file_name, line_no, line, captured_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no
                               ORDER BY loaded_at DESC, line DESC NULLS LAST,
                                        captured_at DESC NULLS LAST) AS rn
  FROM pixel_lines) WHERE rn = 1"""

PIXEL_HISTOGRAM_DEDUPLICATED = f"""WITH latest AS ({LATEST_DELIVERY}),
lenient AS (
  SELECT line, {_int("parts[1]")} AS red, {_int("parts[2]")} AS green, {_int("parts[3]")} AS blue
  FROM (SELECT *, string_split(line, ',') AS parts FROM latest)),
valid AS (SELECT * FROM lenient WHERE line IS NOT NULL AND red IS NOT NULL
          AND green IS NOT NULL AND blue IS NOT NULL)
SELECT 1 AS channel, red AS intensity, count(*) AS count FROM valid GROUP BY red
UNION ALL SELECT 2, green, count(*) FROM valid GROUP BY green
UNION ALL SELECT 3, blue, count(*) FROM valid GROUP BY blue"""

CAMERA_DAY_DRIFT = f"""WITH {_VALID}, cam AS (
  SELECT regexp_extract(file_name, '(^|/)(cam[0-9]+)_[^/]*$', 2) AS camera, CAST(captured_at AS DATE) AS day, red, green, blue
  FROM valid WHERE captured_at IS NOT NULL),
px AS (SELECT camera, day, 1 AS channel, red AS v FROM cam UNION ALL SELECT camera, day, 2, green FROM cam
       UNION ALL SELECT camera, day, 3, blue FROM cam),
h AS (SELECT camera, day, channel, v, count(*) AS c FROM px WHERE camera <> '' GROUP BY ALL),
shares AS (SELECT *, sum(c) OVER (PARTITION BY camera, day, channel) AS n, sum(c) OVER (PARTITION BY camera, channel) AS whole,
                  sum(c) OVER (PARTITION BY camera, channel, v) AS same FROM h)
SELECT camera, day, channel, CAST(max(n) AS BIGINT) AS pixels,
       CASE WHEN max(whole) > max(n) THEN sum(least(c / n, (same - c) / (whole - n))) END AS overlap
FROM shares GROUP BY camera, day, channel"""

EQUALIZE_PIXEL_FILES = f"""WITH latest AS ({LATEST_DELIVERY}),
{_LENIENT.replace("FROM pixel_lines", "FROM latest")},
ok AS (SELECT * FROM lenient WHERE red BETWEEN 0 AND 255 AND green BETWEEN 0 AND 255 AND blue BETWEEN 0 AND 255)
SELECT file_name, line_no, """ + ", ".join(
    f"""CASE WHEN n = m_{c} THEN {c} ELSE 255 * (c_{c} - m_{c}) // (n - m_{c}) END AS {c}""" for c in ("red", "green", "blue")) + """
FROM (SELECT *, """ + ", ".join(f"min(c_{c}) OVER (PARTITION BY file_name) AS m_{c}" for c in ("red", "green", "blue")) + """
      FROM (SELECT *, count(*) OVER (PARTITION BY file_name) AS n, """ + ", ".join(
    f"count(*) OVER (PARTITION BY file_name ORDER BY {c}) AS c_{c}" for c in ("red", "green", "blue")) + " FROM ok))"

PIXEL_LOAD_AUDIT = f"""WITH {_LENIENT}
SELECT file_name, count(*) AS rows,
       sum(CASE WHEN line IS NOT NULL AND red IS NOT NULL AND green IS NOT NULL
                AND blue IS NOT NULL THEN 1 ELSE 0 END) AS valid_rows,
       count(DISTINCT line_no) AS distinct_lines,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM lenient GROUP BY file_name"""

PIXEL_OUT_OF_RANGE_REPORT = f"""WITH {_VALID},
flagged AS (
  SELECT file_name, red, green, blue,
         (red < 0 OR red > 255) AS r_out, (green < 0 OR green > 255) AS g_out,
         (blue < 0 OR blue > 255) AS b_out
  FROM valid)
SELECT file_name, count(*) AS lines,
       sum(CAST(r_out AS BIGINT)) AS red, sum(CAST(g_out AS BIGINT)) AS green,
       sum(CAST(b_out AS BIGINT)) AS blue,
       least(min(CASE WHEN r_out THEN red END), min(CASE WHEN g_out THEN green END),
             min(CASE WHEN b_out THEN blue END)) AS lowest,
       greatest(max(CASE WHEN r_out THEN red END), max(CASE WHEN g_out THEN green END),
                max(CASE WHEN b_out THEN blue END)) AS highest
FROM flagged WHERE r_out OR g_out OR b_out GROUP BY file_name"""

PIXEL_CALIBRATION_IN_FORCE = """
WITH cal AS (
  SELECT line_no, line, loaded_at FROM pixel_lines WHERE file_name = 'capture/shared/calibration_panorama.csv'
  QUALIFY row_number() OVER (PARTITION BY loaded_at ORDER BY line_no DESC, line DESC NULLS LAST) = 1
)
SELECT p.file_name, p.line_no, p.line, p.captured_at, c.line_no AS calibration_line_no, c.line AS calibration_line, c.loaded_at AS calibrated_at
FROM pixel_lines p ASOF LEFT JOIN cal c ON p.captured_at >= c.loaded_at
WHERE p.file_name <> 'capture/shared/calibration_panorama.csv'"""

OVERLAPPING_FILE_DELIVERIES = """
WITH p AS (SELECT file_name AS n, min(loaded_at) AS s, max(loaded_at) AS e FROM pixel_lines GROUP BY file_name)
SELECT a.n AS file_a, b.n AS file_b, greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM p a JOIN p b ON a.n < b.n AND a.s <= b.e AND b.s <= a.e"""

PIXEL_DELIVERY_SESSIONS = """
WITH marked AS (
  SELECT file_name, loaded_at,
         coalesce(loaded_at - lag(loaded_at) OVER (PARTITION BY file_name ORDER BY loaded_at) > INTERVAL 30 MINUTE, false) AS new FROM pixel_lines
), numbered AS (
  SELECT file_name, loaded_at, count_if(new) OVER (PARTITION BY file_name ORDER BY loaded_at) AS session FROM marked
)
SELECT file_name, min(loaded_at) AS started, max(loaded_at) AS ended, count(*) AS rows FROM numbered GROUP BY file_name, session"""

PIXEL_QUARANTINE = f"""WITH {_LENIENT}
SELECT file_name, line_no, line, loaded_at FROM lenient
WHERE NOT (line IS NOT NULL AND red IS NOT NULL AND green IS NOT NULL AND blue IS NOT NULL)"""

CHANNEL_SUMMARY = f"""WITH {_LENIENT},
long AS (SELECT 1 AS channel, red AS v FROM lenient UNION ALL SELECT 2, green FROM lenient
         UNION ALL SELECT 3, blue FROM lenient)
SELECT channel, count(v) AS present, count(*) - count(v) AS missing,
       min(v) AS min_intensity, max(v) AS max_intensity, avg(v) AS mean_intensity
FROM long GROUP BY channel"""

PIXEL_HISTOGRAM_BY_CAPTURE_DAY = f"""WITH {_VALID}, dv AS (
  SELECT CAST(captured_at AT TIME ZONE 'UTC' AS DATE) AS day, red, green, blue
  FROM valid WHERE captured_at IS NOT NULL)
SELECT day, 1 AS channel, red AS intensity, count(*) AS count FROM dv GROUP BY day, red
UNION ALL SELECT day, 2, green, count(*) FROM dv GROUP BY day, green
UNION ALL SELECT day, 3, blue, count(*) FROM dv GROUP BY day, blue"""

_INVALID_COUNT = "(SELECT count(*) FROM lenient WHERE line IS NULL OR red IS NULL OR green IS NULL OR blue IS NULL)"

# Strict reads return nothing at all when any line is malformed.
SCAN_PIXELS_STRICT = f"WITH {_VALID} SELECT red, green, blue FROM valid WHERE {_INVALID_COUNT} = 0"

STRICT_CHANNEL_HISTOGRAM = f"WITH {_HIST} SELECT channel, intensity, count FROM hist WHERE {_INVALID_COUNT} = 0"

# --- lenient reads and offset codes ------------------------------------------

SCAN_PIXELS_LENIENT = f"WITH {_LENIENT} SELECT file_name, line_no, red, green, blue FROM lenient"

UNPIVOT_CHANNELS = f"""WITH {_LENIENT}
SELECT file_name, line_no, 1 AS channel, red AS intensity FROM lenient
UNION ALL SELECT file_name, line_no, 2, green FROM lenient
UNION ALL SELECT file_name, line_no, 3, blue FROM lenient"""

OFFSET_ENCODE = f"""WITH {_LENIENT}
SELECT file_name, line_no, red + 10000 AS red, green + 20000 AS green, blue + 30000 AS blue FROM lenient"""

OFFSET_DECODE = f"""WITH {_LENIENT},
enc AS (SELECT file_name, line_no, red + 10000 AS e FROM lenient
        UNION ALL SELECT file_name, line_no, green + 20000 FROM lenient
        UNION ALL SELECT file_name, line_no, blue + 30000 FROM lenient)
SELECT file_name, line_no, CAST(e // 10000 AS INTEGER) AS channel, e % 1000 AS intensity FROM enc"""

NEST_PIXEL_TUPLE = f"""WITH {_LENIENT}
SELECT {{'red': red + 10000, 'green': green + 20000, 'blue': blue + 30000}} AS px FROM lenient"""

UNION_CHANNELS_BY_POSITION = f"""WITH {_LENIENT}
SELECT 1 AS channel, red AS intensity FROM lenient
UNION ALL SELECT 2, green FROM lenient UNION ALL SELECT 3, blue FROM lenient"""

DECODED_HISTOGRAM = f"""WITH {_DECODED}
SELECT channel, intensity, count(*) AS count FROM decoded GROUP BY channel, intensity"""

SORTED_DECODED_HISTOGRAM = DECODED_HISTOGRAM + " ORDER BY channel NULLS FIRST, intensity NULLS FIRST"

WRITE_HISTOGRAM_COMMA_TEXT = f"""WITH {_DECODED}, h AS (
  SELECT channel, intensity, count(*) AS count FROM decoded GROUP BY channel, intensity)
SELECT '(' || coalesce(CAST(channel AS VARCHAR), '') || ',' || coalesce(CAST(intensity AS VARCHAR), '')
       || '),' || count AS value FROM h"""

LOAD_PIXEL_TABLE = f"WITH {_LENIENT} SELECT red, green, blue FROM lenient"

OFFSET_ENCODE_TABLE = f"""WITH {_LENIENT}
SELECT red + 10000 AS red, green + 20000 AS green, blue + 30000 AS blue FROM lenient"""

CHANNEL_TABLES_OVERWRITE = f"""WITH {_LENIENT}
SELECT CAST((red + 10000) // 10000 AS INTEGER) AS r, (red + 10000) % 1000 AS red, CAST(1 AS BIGINT) AS count
FROM lenient"""

CREATE_OUTPUT_TABLE_AS = f"""WITH {_DECODED}
SELECT channel AS r, intensity AS red, CAST(1 AS BIGINT) AS count FROM decoded"""

# --- graphs --------------------------------------------------------------------

SCAN_ADJACENCY = f"WITH {_ADJ} SELECT id, neighbors FROM adj"

SPLIT_NUMBERS = f"WITH {_ADJ} SELECT file_name, line_no, nums FROM adj"

HEAD_TAIL = f"WITH {_ADJ} SELECT id, CAST(len(neighbors) AS INTEGER) AS degree, neighbors FROM adj"

GRAPH_QUARANTINE = f"""WITH {_ADJ}
SELECT file_name, line_no, line FROM parsed
WHERE line IS NULL OR len(list_filter(nums, lambda x: x IS NULL)) > 0"""

ADJACENCY_TO_EDGES = f"WITH {_ADJ} SELECT src, dst FROM arcs"

ARC_LEAST_END = f"WITH {_ADJ} SELECT src, dst, least(src, dst) AS least FROM arcs"

INITIAL_LABELS = f"WITH {_ADJ} SELECT id, id AS label FROM heads"

GRAPH_FROM_EDGES = f"WITH {_ADJ}, {_ENDPOINTS} SELECT id, id AS label FROM endpoints"

VERTEX_DEGREES = f"""WITH {_ADJ},
ids AS (SELECT id FROM heads UNION SELECT dst FROM arcs),
o AS (SELECT src AS id, count(*) AS n FROM arcs GROUP BY src),
i AS (SELECT dst AS id, count(*) AS n FROM arcs GROUP BY dst)
SELECT ids.id, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree
FROM ids LEFT JOIN o ON o.id = ids.id LEFT JOIN i ON i.id = ids.id"""

MIN_NEIGHBOUR_LABEL = f"""WITH {_ADJ}
SELECT id, min(least(id, coalesce(list_min(neighbors), id))) AS min_id FROM adj GROUP BY id"""

PROPAGATE_ONE_ROUND = f"WITH {_ADJ}, {_rounds('SELECT id, id AS label FROM heads', 'arcs', 1)} SELECT id, label FROM l1"

GRAPH_LABELS_ADOPT = f"WITH {_ADJ}, {_rounds('SELECT id, id AS label FROM heads', 'arcs', 5)} SELECT id, label FROM l5"

GRAPH_SIZES_ADOPT = f"""WITH {_ADJ}, {_rounds('SELECT id, id AS label FROM heads', 'arcs', 5)}
SELECT label, count(*) AS size FROM l5 GROUP BY label ORDER BY label"""

SNAPSHOT_ROUND_STATE = f"""WITH {_ADJ}, {_rounds('SELECT id, id AS label FROM heads', 'arcs', 5)}
SELECT 1 AS round, id, label FROM l1 UNION ALL SELECT 2, id, label FROM l2
UNION ALL SELECT 3, id, label FROM l3 UNION ALL SELECT 4, id, label FROM l4
UNION ALL SELECT 5, id, label FROM l5"""

GRAPH_LABELS_DECLARED = f"""WITH {_ADJ}, {_DECLARED_ARCS},
{_rounds('SELECT id, id AS label FROM heads', 'declared_arcs', 5)}
SELECT adj.id, l5.label FROM adj JOIN l5 ON l5.id = adj.id"""

GRAPH_SIZES_DECLARED = f"""WITH {_ADJ}, {_DECLARED_ARCS},
{_rounds('SELECT id, id AS label FROM heads', 'declared_arcs', 5)}
SELECT l5.label, count(*) AS size FROM adj JOIN l5 ON l5.id = adj.id GROUP BY l5.label ORDER BY l5.label"""

ATTACH_ADJACENCY = f"""WITH {_ADJ}, {_DECLARED_ARCS},
{_rounds('SELECT id, id AS label FROM heads', 'declared_arcs', 5)}
SELECT adj.id, l5.label, adj.neighbors FROM adj JOIN l5 ON l5.id = adj.id"""

GRAPH_LABELS_ENDPOINTS = f"""WITH {_ADJ}, {_ENDPOINTS},
{_rounds('SELECT id, id AS label FROM endpoints', 'arcs', 5)} SELECT id, label FROM l5"""

GRAPH_SIZES_ENDPOINTS = f"""WITH {_ADJ}, {_ENDPOINTS},
{_rounds('SELECT id, id AS label FROM endpoints', 'arcs', 5)}
SELECT label, count(*) AS size FROM l5 GROUP BY label ORDER BY label"""

EDGE_TRIPLETS = f"""WITH {_ADJ}, {_ENDPOINTS},
{_rounds('SELECT id, id AS label FROM endpoints', 'arcs', 5)}
SELECT a.src, a.dst, s.label AS src_label, d.label AS dst_label
FROM arcs a JOIN l5 s ON s.id = a.src JOIN l5 d ON d.id = a.dst"""

EMIT_WHEN_FIRST_MESSAGE = f"""WITH {_ADJ}
SELECT dst AS id, src AS message FROM arcs WHERE src < dst"""


def _pregel_rounds(n: int) -> str:
    parts = ["p0 AS (SELECT id, id AS label FROM endpoints)"]
    for r in range(1, n + 1):
        parts.append(f"""m{r} AS (
  SELECT a.dst AS id, min(CASE WHEN a.src < d.label THEN a.src ELSE s.label END) AS msg
  FROM arcs a JOIN p{r - 1} s ON s.id = a.src JOIN p{r - 1} d ON d.id = a.dst
  WHERE a.src < d.label OR s.label < a.src GROUP BY a.dst),
p{r} AS (SELECT p.id, least(p.label, coalesce(m.msg, p.label)) AS label
         FROM p{r - 1} p LEFT JOIN m{r} m ON m.id = p.id)""")
    return ",\n".join(parts)


PREGEL_MIN_LABEL = f"WITH {_ADJ}, {_ENDPOINTS}, {_pregel_rounds(5)} SELECT id, label FROM p5"

_COMPONENTS = f"""{_ADJ},
und AS (SELECT src AS u, dst AS v FROM arcs UNION SELECT dst, src FROM arcs),
verts AS (SELECT id FROM heads UNION SELECT dst FROM arcs),
reach(id, r) AS (SELECT id, id FROM verts
                 UNION SELECT reach.id, und.v FROM reach JOIN und ON und.u = reach.r),
cc AS (SELECT id, min(r) AS label FROM reach GROUP BY id)"""

GRAPH_COMPONENTS_CONVERGED = f"WITH RECURSIVE {_COMPONENTS} SELECT id, label FROM cc"

COMPONENT_SIZES_CONVERGED = f"""WITH RECURSIVE {_COMPONENTS}
SELECT label, count(*) AS size FROM cc GROUP BY label ORDER BY label"""

GRAPH_LARGEST_COMPONENTS = f"""WITH RECURSIVE {_COMPONENTS},
sizes AS (SELECT label, count(*) AS size FROM cc GROUP BY label)
SELECT CAST(rank AS INTEGER) AS rank, label, size FROM (
  SELECT *, row_number() OVER (ORDER BY size DESC, label) AS rank FROM sizes) WHERE rank <= 10"""

GRAPH_FIVE_ROUND_CHECK = f"""WITH RECURSIVE {_COMPONENTS}, {_ENDPOINTS},
{_rounds('SELECT id, id AS label FROM endpoints', 'arcs', 5)}
SELECT cc.label AS component, count(*) AS size, count(DISTINCT l5.label) AS groups,
       count(*) FILTER (WHERE l5.label <> cc.label) AS misplaced
FROM cc JOIN l5 ON l5.id = cc.id GROUP BY cc.label"""

# --- matrices ----------------------------------------------------------------

GRAPH_TRIANGLE_COUNTS = f"""WITH {_ADJ},
links AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM arcs WHERE src <> dst),
found AS (SELECT x.a, x.b, y.b AS c FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b),
corners AS (SELECT unnest([a, b, c]) AS id FROM found),
vertices AS (SELECT id FROM heads UNION SELECT dst FROM arcs)
SELECT v.id, count(c.id) AS triangles FROM vertices v LEFT JOIN corners c USING (id) GROUP BY v.id"""

SCAN_MATRIX_CELLS = "SELECT matrix, i, j, v FROM matrix_cells WHERE v IS NOT NULL"

MATRIX_MULTIPLY = f"""WITH {_M_CELLS}, {_N_CELLS}
SELECT mc.i, nc.j, sum(mc.v * nc.v) AS v FROM mc JOIN nc ON mc.j = nc.i GROUP BY mc.i, nc.j"""

MATRIX_ADD = f"""WITH {_M_CELLS}, {_P_CELLS}
SELECT i, j, sum(v) AS v FROM (SELECT * FROM mc UNION ALL SELECT * FROM pc) GROUP BY i, j ORDER BY i, j"""

MATRIX_ADD_TRANSPOSED = f"""WITH {_M_CELLS}, {_N_CELLS}
SELECT i, j, sum(v) AS v FROM (SELECT * FROM mc UNION ALL SELECT j AS i, i AS j, v FROM nc)
GROUP BY i, j ORDER BY i, j"""

MATRIX_ADD_INNER = f"""WITH {_M_CELLS}, {_N_CELLS},
a AS (SELECT i, j, sum(v) AS v FROM mc GROUP BY i, j),
b AS (SELECT j AS i, i AS j, sum(v) AS v FROM nc GROUP BY i, j)
SELECT a.i, a.j, a.v + b.v AS v FROM a JOIN b ON a.i = b.i AND a.j = b.j"""

MATRIX_PARTIAL_PRODUCTS = f"""WITH {_M_CELLS}, {_N_CELLS}
SELECT mc.i, mc.j AS k, nc.j, mc.v * nc.v AS v FROM mc JOIN nc ON mc.j = nc.i"""

MATRIX_SHAPE_CHECK = """
WITH s AS (SELECT matrix, max(last_i) AS i, max(last_j) AS j FROM matrix_shapes GROUP BY matrix),
one AS (SELECT (SELECT i FROM s WHERE matrix = 'M') AS mi, (SELECT j FROM s WHERE matrix = 'M') AS mj,
               (SELECT i FROM s WHERE matrix = 'N') AS ni, (SELECT j FROM s WHERE matrix = 'N') AS nj,
               (SELECT i FROM s WHERE matrix = 'P') AS pi, (SELECT j FROM s WHERE matrix = 'P') AS pj),
stray AS (SELECT c.matrix FROM matrix_cells c LEFT JOIN s USING (matrix)
          WHERE c.i < 0 OR c.j < 0 OR coalesce(c.i > s.i, false) OR coalesce(c.j > s.j, false))
SELECT 'M*N' AS operation, mj = ni AS fits, (SELECT count(*) FROM stray WHERE matrix IN ('M', 'N')) AS stray_cells FROM one
UNION ALL SELECT 'M+P', CASE WHEN mi + mj + pi + pj IS NOT NULL THEN mi = pi AND mj = pj END, (SELECT count(*) FROM stray WHERE matrix IN ('M', 'P')) FROM one
UNION ALL SELECT 'M+Nt', CASE WHEN mi + mj + ni + nj IS NOT NULL THEN mi = nj AND mj = ni END, (SELECT count(*) FROM stray WHERE matrix IN ('M', 'N')) FROM one"""

MATRIX_TRANSPOSE = "SELECT j AS i, i AS j, v FROM matrix_cells WHERE matrix = 'N'"

MATRIX_ROW_SUMS = "SELECT matrix, i, sum(v) AS total FROM matrix_cells WHERE v IS NOT NULL GROUP BY matrix, i"

# --- staff, departments, readings ----------------------------------------------

XY_AVERAGE = "SELECT x, avg(y) AS avg_y FROM xy_readings WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x"

STAFF_DEPT_JOIN = "SELECT s.dno, s.ename, d.dname FROM staff s JOIN depts d ON s.dno = d.dno"

STAFF_DEPT_TAGGED = """SELECT CAST(0 AS SMALLINT) AS tag, dno, ename, address, CAST(NULL AS VARCHAR) AS dname FROM staff
UNION ALL SELECT CAST(1 AS SMALLINT), dno, NULL, NULL, dname FROM depts"""

STAFF_PER_DEPARTMENT = """SELECT d.dname, d.dno, coalesce(c.n, 0) AS headcount
FROM depts d LEFT JOIN (SELECT dno, count(*) AS n FROM staff WHERE dno IS NOT NULL GROUP BY dno) c
  ON c.dno = d.dno"""

STAFF_BAGS = "SELECT dno, list(ename) AS names FROM staff GROUP BY dno"

STAFF_BAGS_FLATTEN = "SELECT dno, ename, address FROM staff"

STAFF_DISTINCT = "SELECT DISTINCT ename, dno, address FROM staff"

STAFF_DEPT_UNMATCHED = """
SELECT 'staff' AS source, ename AS name, dno FROM staff s WHERE NOT EXISTS (SELECT 1 FROM depts d WHERE d.dno = s.dno)
UNION ALL
SELECT 'depts', dname, dno FROM depts d WHERE NOT EXISTS (SELECT 1 FROM staff s WHERE s.dno = d.dno)
"""
