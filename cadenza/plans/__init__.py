"""Whole jobs over a catalogue folder.

Each function takes ``(spark, base)``, reads the catalogue tables below
``base`` and returns the job's result as a lazy DataFrame. The ``jobs``
module wraps the ones that persist output as entry points taking input and
output locations.
"""
