"""Dimensions, marts, reports, price monitor and the coupon rule.

Every function takes and returns DataFrames; none collects, counts or reads
the clock (times such as ``as_of`` are parameters).
"""
