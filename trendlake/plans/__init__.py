"""The batch jobs that read and write a lakehouse."""
