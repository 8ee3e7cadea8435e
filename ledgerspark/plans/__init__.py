"""Jobs that write tables: marts, audit log, staging, month close and report exchange."""
