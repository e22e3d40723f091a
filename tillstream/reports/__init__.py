"""Read-only analyses of the workbook, the sales files, the topic and the serving tables."""
