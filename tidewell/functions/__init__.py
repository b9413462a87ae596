"""Column functions: JSON fields, array lambdas, reusable SQL functions and UTC calendar helpers."""
