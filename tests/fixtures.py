"""Hand-built report tables with their expected enforcement results."""

# Speed radar: exactly 90 is legal, lane plays no part, a repeated report is fined twice.
SPEED_INPUT = """
0,1,90,0,1,0,10,16100
30,1,91,0,1,0,11,17700
30,2,120,3,4,1,7,12000
30,2,120,3,4,1,7,12000
60,3,89,1,2,0,20,32200
"""
SPEED_EXPECTED = """
30,1,0,11,0,91
30,2,3,7,1,120
30,2,3,7,1,120
"""

# Average-speed control.  vid 10: full traversal with ignored neighbours; 11: falling
# positions over two segments; 12, 13: ramp lanes void; 14: one report (no row);
# 15: a 60 s gap joins; 16: a 61 s gap splits; 17, 18: either side of 60 mph;
# 19: two positions in one second (Infinity); 20: the last report's xway and dir;
# 21: returns to its start; 22: glitch lane 7 does not void.
AVG_INPUT = """
0,10,70,1,1,0,51,100
30,10,70,1,1,0,52,1000
60,10,70,1,1,0,53,1900
90,10,70,1,2,0,54,2800
120,10,70,1,3,0,55,3700
150,10,70,1,1,0,56,4600
180,10,70,1,4,0,57,5500
0,11,70,2,1,1,56,5000
30,11,70,2,1,1,55,4000
0,12,70,0,0,0,52,1000
30,12,70,0,1,0,53,2000
0,13,70,0,1,0,52,1000
30,13,70,0,4,0,53,2000
0,14,70,0,1,0,54,3000
0,15,70,0,1,0,52,1000
60,15,70,0,1,0,54,2800
0,16,70,0,1,0,52,1000
30,16,70,0,1,0,53,1900
91,16,70,0,1,0,55,4000
121,16,70,0,1,0,56,4900
0,17,70,0,1,0,52,1000
30,17,70,0,1,0,52,1804
0,18,70,0,1,0,52,1000
30,18,70,0,1,0,52,1805
0,19,70,0,1,0,52,1000
0,19,70,0,1,0,52,1010
0,20,70,0,1,0,52,1000
30,20,70,3,1,1,53,1900
0,21,70,0,1,0,52,1000
30,21,70,0,1,0,54,2800
60,21,70,0,1,0,52,1000
0,22,70,0,7,0,52,1000
30,22,70,0,7,0,53,1900
"""
AVG_EXPECTED = """
30,150,10,1,0,67.11
0,30,11,2,1,74.56666666666668
0,60,15,0,0,67.11
0,30,16,0,0,67.11
91,121,16,0,0,67.11
0,30,18,0,0,60.02616666666667
0,0,19,0,0,Infinity
0,30,20,3,1,67.11
0,60,21,0,0,67.11
0,30,22,0,0,67.11
"""

# Accidents.  vid 30: three stops (none); 31: four; 32: six off the 30 s grid (three);
# 33: middle positions differ; 34: fourth position differs (none); 35: span of exactly
# 120 s (none); 36: 10 s cadence (the same row three times); 37: a moving report in
# between; 38: a 105 s span no aligned window covers (none).
ACC_INPUT = """
0,30,0,1,1,0,5,9000
30,30,0,1,1,0,5,9000
60,30,0,1,1,0,5,9000
0,31,0,1,1,0,5,9000
30,31,0,1,1,0,5,9000
60,31,0,1,1,0,5,9000
90,31,0,1,1,0,5,9000
7,32,0,2,4,1,6,9900
37,32,0,2,4,1,6,9900
67,32,0,2,4,1,6,9900
97,32,0,2,4,1,6,9900
127,32,0,2,4,1,6,9900
157,32,0,2,4,1,6,9900
0,33,0,1,1,0,5,9000
30,33,0,1,1,0,5,9005
60,33,0,1,1,0,5,9010
90,33,0,2,1,1,6,9000
0,34,0,1,1,0,5,9000
30,34,0,1,1,0,5,9000
60,34,0,1,1,0,5,9000
90,34,0,1,1,0,5,9001
0,35,0,1,1,0,5,9000
30,35,0,1,1,0,5,9000
60,35,0,1,1,0,5,9000
120,35,0,1,1,0,5,9000
0,36,0,1,1,0,5,9000
10,36,0,1,1,0,5,9000
20,36,0,1,1,0,5,9000
30,36,0,1,1,0,5,9000
40,36,0,1,1,0,5,9000
0,37,0,1,1,0,5,9000
30,37,0,1,1,0,5,9000
45,37,20,1,1,0,5,9100
60,37,0,1,1,0,5,9000
90,37,0,1,1,0,5,9000
20,38,0,1,1,0,5,9000
50,38,0,1,1,0,5,9000
80,38,0,1,1,0,5,9000
125,38,0,1,1,0,5,9000
"""
ACC_EXPECTED = """
0,90,31,1,5,0,9000
7,97,32,2,6,1,9900
37,127,32,2,6,1,9900
67,157,32,2,6,1,9900
0,90,33,1,5,0,9000
0,30,36,1,5,0,9000
0,30,36,1,5,0,9000
0,30,36,1,5,0,9000
0,90,37,1,5,0,9000
"""
