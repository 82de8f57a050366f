"""Writers: catalog tables, JDBC and format conversion."""
