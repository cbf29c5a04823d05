WITH RECURSIVE steps AS (
    SELECT dense_rank() OVER (ORDER BY device_id, event_ts::DATE) AS visit, step,
           row_number() OVER (ORDER BY event_ts, event_id) AS place
    FROM (SELECT DISTINCT event_id, event_ts, device_id, lower(trim(event_type, ' ')) AS step
          FROM activity_log)
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
      AND step IN ('view', 'search', 'click', 'cart', 'purchase', 'signup', 'error')
), taken AS (
    SELECT visit, '' AS start, step AS path, 1 AS step_count, min(place) AS place
    FROM steps GROUP BY visit, step
    UNION ALL
    SELECT t.visit, t.path, t.path || '>' || s.step, t.step_count + 1, min(s.place)
    FROM taken t JOIN steps s ON s.visit = t.visit AND s.place > t.place
    WHERE t.step_count < 5 GROUP BY t.visit, t.path, t.step_count, s.step
), paths AS (
    SELECT start, path, step_count, count(*) AS visit_count FROM taken GROUP BY ALL
)
SELECT p.path, p.step_count, p.visit_count, p.visit_count / shorter.visit_count AS confidence
FROM paths p JOIN paths shorter ON shorter.path = p.start
WHERE 100 * p.visit_count >= (SELECT max(visit) FROM steps)
