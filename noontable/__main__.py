from noontable.cli import main

main()
