"""Jobs over a folder of landed tables.

Each job takes a session and the folder holding the Parquet tables and
returns the result DataFrame; jobs that also write files take their output
folder from the session's shared work folder.
"""
