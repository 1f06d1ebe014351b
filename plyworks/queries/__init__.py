"""Built-in queries. Each takes a session and the folder of input tables and returns a DataFrame.

Queries that write data take an optional ``output`` folder, which defaults to a new one under the shared folder.
Where a query can be expressed in SQL, ``sql/`` holds the equivalent statement, and the tests compare the two.
"""
