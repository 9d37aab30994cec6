"""Runnable jobs: each reads the delivered tables under a source folder and
returns one result DataFrame (writing tables where the job publishes them).

They are thin: the work lives in ``querela.plans`` and ``querela.operators``.
"""
