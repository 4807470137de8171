"""Generic DataFrame operators that Spark lacks, and skew-safe alternatives to built-in ones."""
