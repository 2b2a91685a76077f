"""Graph analyses and statistical models. Each takes a Spark session and a database location.

Spark aggregates an unbounded number of ballots into statistics per member or pair of members.
These grow only with the number of seats in a chamber, so they fit in a single task's memory.
"""
