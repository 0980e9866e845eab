"""Writers: output folders and tables, text logs and Kafka topics."""
