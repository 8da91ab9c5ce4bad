"""Column expressions. They take column names, return Columns and run entirely in the JVM."""
