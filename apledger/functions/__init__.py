"""Column expressions: date parsing, typing by hints, text cleaning and money rounding.

Everything here builds Catalyst expressions, so it runs inside whole-stage
code generation with no Python on the executors.
"""
