"""DataFrame-to-DataFrame operators: extraction, selection and counting."""
