"""Storage-agnostic DataFrame transformations.

Inputs fall into two categories. Daily price tables have one row per asset and date, so the date
range bounds each series and a window partitioned by asset is safe at any table size. Trades,
responses and publications are unbounded and may be skewed towards one asset. They are aggregated
before the shuffle, or processed with `ordered` and `skew`, which split a hot key across tasks.
"""
