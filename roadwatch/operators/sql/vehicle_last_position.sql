-- Each vehicle's latest valid report.
SELECT vid, l.time, l.xway, l.dir, l.seg, l.pos, l.lane, l.spd FROM (
  SELECT vid, MAX({'time': time, 'pos': pos, 'xway': xway, 'dir': dir, 'seg': seg, 'lane': lane, 'spd': spd}) AS l
  FROM vehicle_reports WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL GROUP BY vid)
