"""DataFrame plans: flat tables, reports over them and over the response log."""
