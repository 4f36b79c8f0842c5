-- Reports received more than once.
SELECT time, vid, spd, xway, lane, dir, seg, pos, COUNT(*) AS copies,
       MIN(arrived) AS first_arrived, MAX(arrived) AS last_arrived
FROM vehicle_reports GROUP BY time, vid, spd, xway, lane, dir, seg, pos HAVING COUNT(*) >= 2
