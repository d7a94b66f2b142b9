-- Play sessions per (channel, uid, sid, ver) by plain key windows, in DuckDB.
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY coalesce(try_strptime(sync_time, '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(sync_time, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(left(sync_time, 19) || '+0000', '%Y-%m-%dT%H:%M:%S%z')) ASC NULLS LAST, CASE WHEN ets > 0 THEN trunc(ets) END ASC NULLS LAST, eid) AS rn FROM telemetry) WHERE rn = 1
), c AS (
  SELECT mid, eid, CAST(ets AS BIGINT) AS ets_ms, context.channel AS channel, actor.id AS uid,
         context.sid AS sid, ver, object.id AS object_id, edata.type AS etype, edata.item.id AS item_id
  FROM ev WHERE object.type = 'Content' AND ets > 0
), l AS (
  SELECT *, lag(eid) OVER w AS peid, lag(etype) OVER w AS petype, lag(object_id) OVER w AS pobj,
         lag(ets_ms) OVER w AS pets
  FROM c WINDOW w AS (PARTITION BY channel, uid, sid, ver ORDER BY ets_ms, mid)
), f AS (
  SELECT *, CASE WHEN pets IS NULL OR (eid = 'START' AND lower(etype) = 'content')
                   OR (peid = 'END' AND lower(petype) = 'content')
                   OR (eid <> 'END' AND object_id IS DISTINCT FROM pobj) THEN 1 ELSE 0 END AS new
  FROM l
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY channel, uid, sid, ver ORDER BY ets_ms, mid
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno
  FROM f
), items AS (
  SELECT channel, uid, sid, ver, sno, max(n) AS att FROM (
    SELECT channel, uid, sid, ver, sno, item_id, count(*) AS n FROM s WHERE eid = 'ASSESS'
    GROUP BY ALL) GROUP BY ALL
), g AS (
  SELECT channel, uid, sid, ver, sno,
         first(object_id ORDER BY ets_ms, mid) AS content_id,
         min(ets_ms) AS session_start, max(ets_ms) AS session_end,
         round(CAST(sum(CASE WHEN new = 0 AND ets_ms - pets <= 600000 THEN ets_ms - pets ELSE 0 END) AS DECIMAL(18, 0)) / 1000, 2) AS ts,
         count(*) FILTER (WHERE eid = 'INTERACT') AS interact_count
  FROM s GROUP BY ALL
)
SELECT g.channel, g.uid, g.sid, content_id, session_start, session_end,
       CAST(ts AS DOUBLE) AS time_spent, (session_end - session_start) / 1000.0 AS time_diff,
       interact_count,
       CASE WHEN ts = 0 THEN 0.0 ELSE round(interact_count / (CAST(ts AS DOUBLE) / 60.0), 2) END AS rate,
       CAST(greatest(coalesce(att, 1), 1) AS INTEGER) AS attempts
FROM g LEFT JOIN items i
  ON g.channel IS NOT DISTINCT FROM i.channel AND g.uid IS NOT DISTINCT FROM i.uid
 AND g.sid IS NOT DISTINCT FROM i.sid AND g.ver IS NOT DISTINCT FROM i.ver AND g.sno = i.sno
WHERE ts >= 1
