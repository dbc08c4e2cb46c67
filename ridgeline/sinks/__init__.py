"""Writers: table writes with explicit schema rules, catalog definitions and JDBC loads."""
