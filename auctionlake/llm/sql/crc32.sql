-- The CRC-32 of a text's UTF-8 bytes, bit by bit. 3988292384 is the reflected polynomial.
xor(4294967295, list_reduce(
    [4294967295] || flatten(list_transform(
        list_transform(regexp_extract_all(hex(encode({text})), '..'), lambda digits: ('0x' || digits)::BIGINT),
        lambda octet: [octet, 0, 0, 0, 0, 0, 0, 0]
    )),
    lambda register, entering: xor(xor(register, entering) >> 1, (xor(register, entering) & 1) * 3988292384)
))
