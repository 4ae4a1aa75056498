"""Composable ``DataFrame -> DataFrame`` operators over log lines and reports."""
