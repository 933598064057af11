"""Jobs: functions of (SparkSession, tables folder) that read the inputs and run the
operators, one per report."""
