"""The jobs, one module per workflow.

``holdings`` (position resolution and weights), ``frontsheet`` (front sheet,
weight columns, symbol export), ``positions`` (position-history reports),
``market_data``, ``reconciliation``, ``classification``, ``graph`` (entity
graph queries), ``proxy``, ``ratings``, ``audit``, ``screening``, ``notes`` and
``sql_api``. Each offers DataFrame functions and ``*_job(spark, folder)``
entry points over a folder of landed tables.
"""
