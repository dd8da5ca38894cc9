-- The check digit of the first nine digits.
[0, 1, 9, 8, 7, 6, 5, 4, 3, 2, 1][1 + list_sum([
    try_cast(substr($1, place, 1) AS INTEGER) * [41, 37, 29, 23, 19, 17, 13, 7, 3][place]
    FOR place IN range(1, 10)
])::INTEGER % 11]
