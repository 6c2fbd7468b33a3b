"""Convert assets into artifacts for the target platform.

Each converter takes assets of the types it supports and adds three columns: the generated `artifact`, review `flags`,
and a `failure` reason if the conversion failed. Source code is processed as text and is never executed.
"""
