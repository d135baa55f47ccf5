"""Ready-made questions about a folder of sensor, upload and bank tables.

Every query is a function of a session and the folder. ``inputs`` describes the tables. A module
``<name>_sql`` states, in DuckDB SQL, what the queries of the module ``<name>`` must return.
"""
