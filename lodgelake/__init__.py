"""lodgelake: a Spark analytics engine for short-term rental listings.

Raw listing exports become a bronze layer (text, null tokens as NULL), a
typed silver layer (gap-free ids in file order, tolerant parsing, cleaned or
imputed room types) and gold tables of price, availability, reviews and a
cost-benefit ranking per neighbourhood and room type, with quality checks,
diagnostics and streaming variants. Every step is a DataFrame plan.
"""

__version__ = "0.1.0"
