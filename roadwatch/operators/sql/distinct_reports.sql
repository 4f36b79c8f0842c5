-- One row per distinct report with its first arrival.
SELECT time, vid, spd, xway, lane, dir, seg, pos, MIN(arrived) AS arrived
FROM vehicle_reports GROUP BY time, vid, spd, xway, lane, dir, seg, pos
