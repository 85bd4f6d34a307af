WITH searches AS (
  SELECT DISTINCT o.city AS departure_city, a.city AS arrival_city, DATE '2026-04-06' AS flight_date
  FROM search_cities o, search_cities a WHERE o.role = 'origin' AND a.role IN ('destination', 'hub')
),
files AS (
  SELECT path, try_cast(part[5] AS DATE) AS day
  FROM (SELECT path, string_split(path, '/') AS part FROM snapshot_files
        WHERE regexp_full_match(path, 'file:/data/fare_snapshots/[0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]*[.]csv')) t
  WHERE try_cast(part[4] AS DATE) IS NOT NULL AND try_cast(part[5] AS DATE) IS NOT NULL
),
run_days AS (SELECT DISTINCT day AS run_day FROM files),
finished AS (
  SELECT s.*, f.day
  FROM searches s JOIN files f
    ON f.path = 'file:/data/fare_snapshots/' || s.flight_date || '/' || f.day || '/' || s.departure_city || '-' || s.arrival_city || '.csv'
)
SELECT r.run_day, s.departure_city, s.arrival_city, s.flight_date, max(f.day) AS last_finished_day
FROM searches s JOIN run_days r ON r.run_day <= s.flight_date
LEFT JOIN finished f ON f.departure_city = s.departure_city AND f.arrival_city = s.arrival_city AND f.flight_date = s.flight_date AND f.day <= r.run_day
GROUP BY r.run_day, s.departure_city, s.arrival_city, s.flight_date
HAVING max(f.day) IS NULL OR r.run_day - max(f.day) >= 3
