"""Extract the main content of web pages using a minimum cut."""
