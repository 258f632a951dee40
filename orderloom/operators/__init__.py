"""Data preparation steps, implemented as DataFrame transformations.

All operators use the column names ``user_no``, ``product_code`` and ``order_date``. A null or empty
user or product is treated as missing, and keys are compared by exact string equality.
"""
